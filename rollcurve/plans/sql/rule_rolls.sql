-- The rolls of all three rules, with the first seq whose date repeats the one before.
-- uses: roll_open_interest roll_exp_month roll_expiration
WITH rolls AS (
    SELECT 'open_interest' AS roll_rule, * EXCLUDE (by_crossover) FROM roll_open_interest
    UNION ALL SELECT 'exp_month', * EXCLUDE (last_date) FROM roll_exp_month
    UNION ALL SELECT 'expiration', * FROM roll_expiration
)
SELECT *, min(seq) FILTER (roll_date = previous_date) OVER (PARTITION BY symbol, roll_rule) AS repeat_seq
FROM (SELECT *, lag(roll_date) OVER (PARTITION BY symbol, roll_rule ORDER BY seq) AS previous_date FROM rolls)
