-- The labelled days that the roll timing model scores.
-- uses: open_interest_schedule adjacent_contract_pairs
SELECT symbol, seq, trade_date, roll_date - trade_date <= 7 AS rolls_soon
FROM (SELECT *, lag(roll_date) OVER (PARTITION BY symbol ORDER BY seq) AS previous FROM open_interest_schedule)
JOIN adjacent_contract_pairs USING (symbol, seq)
WHERE trade_date >= DATE '2024-01-01' AND trade_date < roll_date AND (previous IS NULL OR trade_date > previous)
