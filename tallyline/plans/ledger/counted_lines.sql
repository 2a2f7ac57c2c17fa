-- The lines that pass every rule, reversals included.
-- uses: ledger_lines
SELECT * FROM ledger_lines WHERE is_counted
