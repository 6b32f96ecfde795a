-- Each rule's unadjusted series.
-- uses: segment_bars
SELECT symbol, roll_rule, trade_date, contract, open_price, high_price, low_price, close_price, volume, open_interest
FROM segment_bars
QUALIFY row_number() OVER (PARTITION BY symbol, roll_rule, trade_date ORDER BY seq DESC) = 1
