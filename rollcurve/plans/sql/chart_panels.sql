-- The last 80 bars of each timeframe, with the average summed over all earlier ones.
-- uses: charted_series period_bars
WITH bars AS (
    SELECT series, 'daily' AS timeframe, trade_date AS bar_date,
           open_price, high_price, low_price, close_price, volume, open_interest
    FROM charted_series
    UNION ALL
    SELECT * EXCLUDE (day_count) FROM period_bars
), placed AS (
    SELECT *, (row_number() OVER (PARTITION BY series, timeframe ORDER BY bar_date) - 1
               - greatest(count(*) OVER (PARTITION BY series, timeframe) - 80, 0))::INT AS x
    FROM bars
), averages AS (
    SELECT t.series, t.timeframe, t.x,
           sum(pow(19 / 21, t.x - j.x) * j.close_price) / sum(pow(19 / 21, t.x - j.x)) AS ema
    FROM placed t JOIN placed j ON j.series = t.series AND j.timeframe = t.timeframe AND j.x <= t.x
    WHERE t.x >= 0 AND j.close_price IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 20
)
SELECT series, timeframe, x, bar_date, open_price, high_price, low_price, close_price, volume, open_interest, ema,
       CASE WHEN close_price >= open_price THEN 'up' WHEN close_price < open_price THEN 'down' END AS direction,
       CASE WHEN x % 11 <> 0 THEN NULL
            WHEN timeframe = 'daily' THEN strftime(bar_date, '%b %-d')
            WHEN timeframe = 'weekly' THEN strftime(bar_date, '%b %y''')
            ELSE strftime(bar_date, '%b %Y') END AS axis_label
FROM placed LEFT JOIN averages USING (series, timeframe, x)
WHERE x >= 0
