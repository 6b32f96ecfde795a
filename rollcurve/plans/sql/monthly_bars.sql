-- Each product's monthly bars.
-- uses: period_bars
SELECT series AS symbol, bar_date AS period_end, * EXCLUDE (series, timeframe, bar_date)
FROM period_bars WHERE timeframe = 'monthly'
