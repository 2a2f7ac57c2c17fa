-- uses: counters_per_export
SELECT * FROM counters_per_export
