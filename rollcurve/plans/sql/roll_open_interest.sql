-- Rolls on the first crossover after the previous roll, or else on the last date.
-- uses: roll_expiration adjacent_contract_pairs
WITH RECURSIVE walk AS (
    SELECT DISTINCT symbol, 0 AS seq, DATE '1900-01-01' AS roll_date, false AS by_crossover FROM roll_expiration
    UNION ALL
    SELECT e.symbol, e.seq, coalesce(min(p.trade_date), e.roll_date), min(p.trade_date) IS NOT NULL
    FROM walk w
    JOIN roll_expiration e ON e.symbol = w.symbol AND e.seq = w.seq + 1
    LEFT JOIN (SELECT * FROM adjacent_contract_pairs WHERE is_crossover) p
           ON p.symbol = e.symbol AND p.seq = e.seq AND p.trade_date > w.roll_date
    GROUP BY e.symbol, e.seq, e.roll_date
)
SELECT symbol, seq, from_contract, to_contract, walk.roll_date, by_crossover
FROM walk JOIN roll_expiration USING (symbol, seq)
