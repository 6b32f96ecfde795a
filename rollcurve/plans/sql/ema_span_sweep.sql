-- Four averages of the back-adjusted close.
-- uses: averaged_closes=backadjusted_series moving_averages
SELECT symbol, trade_date, close_price,
       max(ema) FILTER (span = 5) AS ema_5, max(ema) FILTER (span = 20) AS ema_20,
       max(ema) FILTER (span = 50) AS ema_50, max(ema) FILTER (span = 200) AS ema_200
FROM moving_averages GROUP BY ALL
