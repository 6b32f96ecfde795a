-- The manifest rows without a usable file from their own run.
-- uses: contract_manifest file_ledger
WITH tried AS (
    SELECT DISTINCT file_id, run_id, contract, file_id IN (SELECT file_id FROM contract_bars) AS is_usable
    FROM deliveries
    UNION ALL
    SELECT file_id, run_id, contract, good_lines > 0 FROM file_ledger
)
SELECT run_id, contract, symbol, source_url, count(file_id) AS attempts,
       if(count(file_id) = 0, 'never_fetched', 'unusable') AS reason
FROM contract_manifest
JOIN load_runs USING (run_id)
JOIN contract_catalog ON code = contract
LEFT JOIN tried USING (run_id, contract)
WHERE from_date IS NULL OR from_date <= run_date
GROUP BY run_id, contract, symbol, source_url
HAVING count(*) FILTER (is_usable) = 0
