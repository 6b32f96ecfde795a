-- The series whose close is averaged.
-- uses: continuous_series
SELECT symbol, trade_date, close_price FROM continuous_series
