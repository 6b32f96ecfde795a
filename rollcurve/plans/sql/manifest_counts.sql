-- The size of each run.
-- uses: contract_manifest
SELECT run_id, run_date, is_update, count(contract) AS contract_count,
       count(DISTINCT symbol) AS product_count, count(contract) * 0.3::DOUBLE AS min_seconds
FROM load_runs LEFT JOIN contract_manifest USING (run_id)
GROUP BY run_id, run_date, is_update
