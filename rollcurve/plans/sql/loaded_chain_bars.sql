-- The chain bars in the store after each run date, with date and symbol in the place of a symbol.
-- uses: contract_chain file_bars contract_manifest inbox_headers inbox_ingest
WITH files AS (
    SELECT run_id, contract, fetched_at, file_id FROM deliveries
    UNION
    SELECT run_id, contract, fetched_at, file_id FROM inbox_headers WHERE is_accepted
), stored AS (
    SELECT days.run_date AS report_date, file_id
    FROM files SEMI JOIN contract_manifest USING (run_id, contract)
    JOIN load_runs own USING (run_id) JOIN load_runs days ON own.run_date <= days.run_date
    QUALIFY row_number() OVER (PARTITION BY days.run_date, contract
                               ORDER BY own.run_date DESC, own.run_id DESC, fetched_at DESC, file_id DESC) = 1
), bars AS (
    SELECT * EXCLUDE (symbol) FROM file_bars
    UNION ALL
    SELECT contract, trade_date, open_price, high_price, low_price, coalesce(last_price, settle_price),
           volume, open_interest, file_id
    FROM inbox_ingest
    QUALIFY row_number() OVER (PARTITION BY file_id, trade_date ORDER BY line_no DESC) = 1
)
SELECT struct_pack(report_date, product := c.symbol) AS symbol,
       dense_rank() OVER (PARTITION BY report_date, c.symbol ORDER BY chain_pos)::INT - 1 AS seq,
       contract, trade_date, open_price, high_price, low_price, close_price, volume, open_interest
FROM stored JOIN bars USING (file_id) JOIN contract_chain c USING (contract)
