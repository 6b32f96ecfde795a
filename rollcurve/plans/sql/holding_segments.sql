-- The held contracts: a skipped one passes its pending date on.
-- uses: chain_bars chain_links roll_schedule
WITH RECURSIVE walk AS (
    SELECT symbol, unnest(['open_interest', 'exp_month', 'expiration']) AS roll_rule, seq, contract,
           NULL::VARCHAR AS from_contract, NULL::DATE AS roll_in, true AS is_held
    FROM chain_links WHERE seq = 0
    UNION ALL
    SELECT r.symbol, r.roll_rule, r.seq, l.contract, if(w.is_held, w.contract, w.from_contract),
           if(w.is_held, r.roll_date, w.roll_in), l.last_date >= if(w.is_held, r.roll_date, w.roll_in)
    FROM walk w
    JOIN roll_schedule r ON r.symbol = w.symbol AND r.roll_rule = w.roll_rule AND r.seq = w.seq + 1
    JOIN chain_links l ON l.symbol = r.symbol AND l.seq = r.seq
)
SELECT symbol, roll_rule, seq, contract, from_contract, roll_in, count(*) AS bar_count
FROM walk JOIN chain_bars USING (symbol, seq, contract)
WHERE is_held AND (roll_in IS NULL OR trade_date >= roll_in)
GROUP BY ALL
