-- Each contract's dates, volume and peak open interest.
-- uses: canonical_bars
SELECT contract, symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bar_count,
       coalesce(sum(volume), 0) AS total_volume, max(open_interest) AS peak_interest,
       min(trade_date) FILTER (open_interest = peak) AS peak_date
FROM (SELECT *, max(open_interest) OVER (PARTITION BY contract) AS peak FROM canonical_bars)
GROUP BY contract, symbol
