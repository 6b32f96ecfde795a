-- All six series.
-- uses: stitched_series adjusted_series
SELECT symbol, roll_rule, true AS is_backadjusted, * EXCLUDE (symbol, roll_rule, gap, raw_close) FROM adjusted_series
UNION ALL
SELECT symbol, roll_rule, false, * EXCLUDE (symbol, roll_rule), 0 FROM stitched_series
