-- The side of its average on which each chart ends.
-- uses: chart_panels
WITH ends AS (
    SELECT *, CASE WHEN close_price - ema > 1e-6 THEN 'above' WHEN close_price - ema < -1e-6 THEN 'below'
                   WHEN close_price - ema IS NOT NULL THEN 'level' END AS side
    FROM chart_panels QUALIFY x = max(x) OVER (PARTITION BY series, timeframe)
)
SELECT series AS symbol, max(bar_date) FILTER (timeframe = 'daily') AS as_of,
       max(close_price) FILTER (timeframe = 'daily') AS close_price,
       max(side) FILTER (timeframe = 'daily') AS daily_side,
       max(side) FILTER (timeframe = 'weekly') AS weekly_side,
       max(side) FILTER (timeframe = 'monthly') AS monthly_side,
       CASE WHEN count(side) < 3 THEN 'unknown' WHEN bool_and(side = 'above') THEN 'up'
            WHEN bool_and(side = 'below') THEN 'down' ELSE 'mixed' END AS trend
FROM ends GROUP BY series
