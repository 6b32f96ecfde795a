-- The incoming contract's share of open interest around the rolls.
-- uses: roll_schedule adjacent_contract_pairs
SELECT symbol, roll_rule, (trade_date - roll_date)::INT AS day_offset, count(*) AS roll_count,
       avg(to_interest / (from_interest + to_interest)) AS mean_share, count(*) FILTER (is_crossover) AS crossed_count
FROM roll_schedule JOIN adjacent_contract_pairs USING (symbol, seq)
WHERE abs(trade_date - roll_date) <= 14 AND from_interest >= 0 AND to_interest >= 0 AND from_interest + to_interest > 0
GROUP BY ALL
