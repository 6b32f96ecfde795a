-- The change of the back-adjusted close from one week to the very next.
-- uses: adjusted_series
WITH weeks AS (
    SELECT symbol, date_trunc('week', trade_date)::DATE + 6 AS period_end, close_price, raw_close
    FROM adjusted_series WHERE roll_rule = 'open_interest' AND close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, period_end ORDER BY trade_date DESC) = 1
)
SELECT b.symbol, b.period_end, b.close_price - a.close_price AS change, a.raw_close AS base
FROM weeks a JOIN weeks b ON a.symbol = b.symbol AND a.period_end + 7 = b.period_end
