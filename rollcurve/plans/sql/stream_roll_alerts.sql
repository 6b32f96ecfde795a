-- The schedule once every notice has been applied.
-- uses: open_interest_schedule
SELECT * FROM open_interest_schedule
