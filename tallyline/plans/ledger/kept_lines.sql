-- The first row of each line id.
-- uses: typed_rows
SELECT * FROM typed_rows WHERE is_kept
