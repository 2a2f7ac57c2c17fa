-- uses: typed_rows
SELECT ingest_seq, created_ts, date, year_month FROM typed_rows
