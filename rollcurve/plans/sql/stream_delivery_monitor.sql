-- The files fetched per ten minutes.
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS file_count,
       count(*) FILTER (delay > 3600) AS late_count, max(delay) AS max_delay_seconds, count(*) > 2000 AS over_limit
FROM (SELECT DISTINCT *, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay FROM deliveries)
GROUP BY window_start
