-- uses: typed_rows
SELECT ingest_seq, unit_price_num::DOUBLE AS unit_price_num, read_price IS NOT NULL AS is_readable FROM typed_rows
