-- The 20-bar average of the continuous close.
-- uses: moving_averages
SELECT * EXCLUDE (span) FROM moving_averages WHERE span = 20
