-- The contracts that each run must fetch.
-- uses: followed_contracts
SELECT run_id, contract, symbol, cutoff, to_date,
       'https://vendor.example/datasets/' || contract || '.csv?order=asc' AS source_url,
       'raw_csv/futures/' || symbol || '/daily/' || contract || '.csv' AS file_path
FROM (SELECT run_id, if(is_update, run_date - 91, DATE '1900-01-01') AS cutoff FROM load_runs)
JOIN followed_contracts ON to_date >= cutoff
