-- Products above and below their average, per exchange and day.
-- uses: daily_ema
SELECT coalesce(exchange_code, 'unknown') AS exchange_code, trade_date, count(*) AS product_count,
       count(*) FILTER (close_price - ema > 1e-6) AS above_count,
       count(*) FILTER (close_price - ema < -1e-6) AS below_count, above_count / product_count AS above_share
FROM daily_ema JOIN products USING (symbol)
WHERE close_price IS NOT NULL AND ema IS NOT NULL
GROUP BY 1, 2
