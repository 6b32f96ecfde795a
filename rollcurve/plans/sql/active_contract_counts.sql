-- The exact numbers of contracts and products that traded, which sketches estimate.
SELECT coalesce(exchange_code, 'unknown') AS exchange_code, grain, date_trunc(grain, trade_date)::DATE AS period_start,
       count(DISTINCT contract) AS active_contracts, count(DISTINCT symbol) AS active_products
FROM (SELECT *, unnest(['month', 'year']) AS grain FROM contract_bars) JOIN products USING (symbol)
WHERE trade_date IS NOT NULL AND volume > 0 AND NOT isnan(volume)
GROUP BY ALL
