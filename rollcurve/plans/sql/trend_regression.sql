-- Each product's least-squares line from the distance to its average to the next change.
-- uses: ema_span_sweep
WITH points AS (
    SELECT symbol, trade_date, close_price - ema_20 AS x,
           lead(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) - close_price AS y
    FROM ema_span_sweep WHERE close_price IS NOT NULL AND ema_20 IS NOT NULL
), fits AS (
    SELECT symbol, count(*) AS example_count, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
           CASE WHEN min(y) < max(y) THEN pow(corr(x, y), 2) END AS r_squared
    FROM points WHERE y IS NOT NULL GROUP BY symbol HAVING count(*) >= 30 AND max(x) - min(x) > 1e-6
)
SELECT fits.*, trade_date AS as_of, intercept + slope * x AS forecast
FROM fits JOIN points USING (symbol) WHERE y IS NULL
