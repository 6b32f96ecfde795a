-- The open-interest schedule.
-- uses: roll_open_interest roll_schedule
SELECT * FROM roll_open_interest
SEMI JOIN (SELECT * FROM roll_schedule WHERE roll_rule = 'open_interest') USING (symbol, seq)
