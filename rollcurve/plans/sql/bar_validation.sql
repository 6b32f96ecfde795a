-- The checks that each bar fails.
-- uses: canonical_bars
SELECT * FROM (
    SELECT symbol, contract, trade_date, unnest([
        if(close_price IS NULL, 'no_close', NULL),
        if(close_price = 0, 'zero_close', NULL),
        if(high_price < low_price, 'high_below_low', NULL),
        if(open_price NOT BETWEEN low_price AND high_price, 'open_outside_range', NULL),
        if(close_price NOT BETWEEN low_price AND high_price, 'close_outside_range', NULL),
        if(volume < 0, 'negative_volume', NULL),
        if(open_interest < 0, 'negative_interest', NULL),
        if(isodow(trade_date) > 5, 'weekend', NULL)]) AS check_name
    FROM canonical_bars
) WHERE check_name IS NOT NULL
