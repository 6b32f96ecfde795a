-- The daily series to chart, each under a key of any type.
-- uses: continuous_series
SELECT symbol AS series, * FROM continuous_series
