-- Weekly and monthly bars of the charted series, empty periods included.
-- uses: charted_series
WITH calendar AS (
    SELECT series, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
    FROM charted_series GROUP BY series
), periods AS (
    SELECT *, 'weekly' AS timeframe, date_trunc('week', trade_date)::DATE + 6 AS bar_date FROM calendar
    UNION ALL
    SELECT *, 'monthly', last_day(trade_date) FROM calendar
)
SELECT series, timeframe, bar_date, arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price, coalesce(sum(volume), 0) AS volume,
       arg_max(open_interest, trade_date) AS open_interest, count(contract)::INT AS day_count
FROM periods LEFT JOIN charted_series USING (series, trade_date)
GROUP BY series, timeframe, bar_date
