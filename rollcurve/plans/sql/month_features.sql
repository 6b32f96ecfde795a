-- The two features of each product month that are clustered into regimes.
-- uses: ema_span_sweep
SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
       sum(change) / sum(abs(change)) AS efficiency, avg((close_price - ema_20 > 1e-6)::INT) AS above_share
FROM (SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS change
      FROM ema_span_sweep WHERE close_price IS NOT NULL)
WHERE ema_20 IS NOT NULL
GROUP BY ALL HAVING count(*) >= 10 AND sum(abs(change)) > 0
