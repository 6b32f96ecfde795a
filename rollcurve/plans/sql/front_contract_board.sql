-- The last held contract and its latest bar.
-- uses: segment_bars contract_chain
SELECT symbol, roll_rule, contract, roll_in, next_contract, trade_date AS last_date, close_price, open_interest,
       (DATE '2024-06-03' - trade_date)::INT AS days_stale
FROM segment_bars JOIN contract_chain USING (symbol, seq, contract)
QUALIFY row_number() OVER (PARTITION BY symbol, roll_rule ORDER BY seq DESC, trade_date DESC) = 1
