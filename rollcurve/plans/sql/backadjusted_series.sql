-- The back-adjusted open-interest series.
-- uses: adjusted_series
SELECT * EXCLUDE (roll_rule, raw_close) FROM adjusted_series WHERE roll_rule = 'open_interest'
