-- The rolls before the first two that share a date.
-- uses: rule_rolls
SELECT symbol, roll_rule, seq, from_contract, to_contract, roll_date
FROM rule_rolls WHERE repeat_seq IS NULL OR seq < repeat_seq - 1
