-- The chain bars as known on each run date, with date and symbol in the place of a symbol.
-- uses: contract_chain file_bars
WITH known AS (
    SELECT run_date AS report_date, file_id FROM load_runs JOIN deliveries ON landed_at::DATE <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, contract ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT struct_pack(report_date, product := c.symbol) AS symbol,
       dense_rank() OVER (PARTITION BY report_date, c.symbol ORDER BY chain_pos)::INT - 1 AS seq,
       contract, trade_date, open_price, high_price, low_price, close_price, volume, open_interest
FROM known JOIN file_bars USING (file_id) JOIN contract_chain c USING (contract)
