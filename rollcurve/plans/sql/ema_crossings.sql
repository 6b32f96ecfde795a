-- The days on which the close changes sides with its average.
-- uses: ema_span_sweep
WITH crossings AS (
    SELECT symbol, trade_date, if(close_price > ema_20, 'above', 'below') AS side, close_price
    FROM ema_span_sweep WHERE abs(close_price - ema_20) > 1e-6
    QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY trade_date)
)
SELECT *, lead(trade_date) OVER by_date AS next_date, lead(close_price) OVER by_date - close_price AS price_move
FROM crossings WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
