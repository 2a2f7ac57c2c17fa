-- The counted lines that are not reversals.
-- uses: counted_lines
SELECT * FROM counted_lines WHERE is_sale
