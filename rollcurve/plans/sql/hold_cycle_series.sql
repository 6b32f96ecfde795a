-- The back-adjusted series over the held months.
-- uses: product_cycles=hold_cycles backadjusted_series
SELECT * FROM backadjusted_series
