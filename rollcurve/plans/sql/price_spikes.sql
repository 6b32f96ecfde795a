-- The positive closes at twice, or half, of both their neighbours.
-- uses: canonical_bars
SELECT symbol, contract, trade_date, lag(close_price) OVER days AS previous_close, close_price,
       lead(close_price) OVER days AS next_close
FROM canonical_bars WHERE close_price > 0
WINDOW days AS (PARTITION BY contract ORDER BY trade_date)
QUALIFY previous_close + next_close IS NOT NULL
    AND (close_price >= 2 * greatest(previous_close, next_close)
         OR close_price <= least(previous_close, next_close) / 2)
