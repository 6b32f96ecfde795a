-- The unadjusted open-interest series.
-- uses: stitched_series
SELECT * EXCLUDE (roll_rule) FROM stitched_series WHERE roll_rule = 'open_interest'
