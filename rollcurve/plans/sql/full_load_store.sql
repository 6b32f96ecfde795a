-- The lines of each selected contract's newest file from a full run.
-- uses: contract_manifest distinct_lines
SELECT * FROM distinct_lines WHERE file_id IN (
    SELECT file_id
    FROM deliveries JOIN contract_manifest USING (run_id, contract) JOIN load_runs USING (run_id)
    WHERE NOT is_update
    QUALIFY row_number() OVER (PARTITION BY contract ORDER BY fetched_at DESC, file_id DESC) = 1
)
