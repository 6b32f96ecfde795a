-- The bars that the held contracts offer to the open-interest series.
-- uses: segment_bars
SELECT symbol, seq, roll_in, trade_date, contract,
       open_price, high_price, low_price, close_price, volume, open_interest,
       seq = max(seq) OVER (PARTITION BY symbol, trade_date) AS is_shown
FROM segment_bars WHERE roll_rule = 'open_interest'
