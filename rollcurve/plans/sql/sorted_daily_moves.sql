-- All relative daily moves per exchange and year, whose quantiles a sketch estimates.
-- uses: adjusted_series
WITH changes AS (
    SELECT *, close_price - lag(close_price) OVER days AS change, lag(raw_close) OVER days AS base
    FROM adjusted_series WHERE roll_rule = 'open_interest' AND close_price IS NOT NULL
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT coalesce(exchange_code, 'unknown') AS exchange_code, year(trade_date) AS trade_year,
       list(change / base ORDER BY change / base) AS moves
FROM changes JOIN products USING (symbol) WHERE base > 0 GROUP BY ALL
