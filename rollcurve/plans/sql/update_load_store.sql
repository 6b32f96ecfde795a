-- The lines of each contract's file from the last update that selected it, or else from the full load.
-- uses: contract_manifest distinct_lines full_load_store
WITH updated AS (
    SELECT contract, file_id
    FROM deliveries JOIN contract_manifest USING (run_id, contract) JOIN load_runs USING (run_id)
    WHERE is_update
    QUALIFY row_number() OVER (
        PARTITION BY contract ORDER BY run_date DESC, run_id DESC, fetched_at DESC, file_id DESC) = 1
)
SELECT * FROM full_load_store ANTI JOIN updated USING (contract)
UNION ALL
SELECT * FROM distinct_lines SEMI JOIN updated USING (file_id)
