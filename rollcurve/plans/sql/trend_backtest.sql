-- The outcome of following each moving average.
-- uses: ema_span_sweep
WITH positions AS (
    SELECT symbol, replace(name, 'ema_', '')::INT AS span, trade_date, close_price,
           CASE WHEN close_price - ema > 1e-6 THEN 1 WHEN close_price - ema < -1e-6 THEN -1 ELSE 0 END AS held
    FROM ema_span_sweep UNPIVOT (ema FOR name IN (ema_5, ema_20, ema_50, ema_200))
    WHERE close_price IS NOT NULL
), profits AS (
    SELECT *, held <> lag(held, 1, 0) OVER days AS is_trade,
           coalesce(lag(held) OVER days * (close_price - lag(close_price) OVER days), 0) AS profit
    FROM positions WINDOW days AS (PARTITION BY symbol, span ORDER BY trade_date)
), equities AS (
    SELECT *, sum(profit) OVER (PARTITION BY symbol, span ORDER BY trade_date) AS equity FROM profits
), drawdowns AS (
    SELECT *, max(equity) OVER (PARTITION BY symbol, span ORDER BY trade_date) - equity AS drawdown FROM equities
), spells AS (
    SELECT *, sum((drawdown <= 1e-6)::INT) OVER (PARTITION BY symbol, span ORDER BY trade_date) AS spell FROM drawdowns
)
SELECT symbol, span, count(*) AS day_count, count(*) FILTER (is_trade) AS trade_count,
       arg_max(equity, trade_date) AS total_profit, max(drawdown) AS max_drawdown, max(days_under) AS longest_drawdown
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, span, spell) - 1 AS days_under FROM spells)
GROUP BY symbol, span
