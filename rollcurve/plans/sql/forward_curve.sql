-- Each day's closes in chain order.
-- uses: chain_bars
SELECT symbol, trade_date, row_number() OVER along::INT AS tenor, contract, close_price,
       count(*) OVER (PARTITION BY symbol, trade_date)::INT AS curve_length,
       close_price - first_value(close_price) OVER along AS front_spread,
       lead(close_price) OVER along - close_price AS next_spread
FROM chain_bars WHERE close_price IS NOT NULL
WINDOW along AS (PARTITION BY symbol, trade_date ORDER BY seq)
