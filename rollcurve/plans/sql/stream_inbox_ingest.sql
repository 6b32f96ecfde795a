-- The ledger once every file has been ingested.
-- uses: file_ledger
SELECT * FROM file_ledger
