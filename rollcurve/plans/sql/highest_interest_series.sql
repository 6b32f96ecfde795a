-- Each day's contract with the most open interest.
-- uses: chain_bars continuous_series
SELECT symbol, trade_date, b.contract, b.close_price, b.open_interest, s.contract AS rolled_contract,
       coalesce(b.contract = s.contract, false) AS agrees
FROM chain_bars b LEFT JOIN continuous_series s USING (symbol, trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY b.open_interest DESC NULLS LAST, seq) = 1
