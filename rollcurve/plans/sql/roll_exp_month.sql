-- Rolls on the last first of a month before the outgoing contract's last date.
-- uses: roll_expiration
SELECT symbol, seq, from_contract, to_contract, date_trunc('month', e.roll_date - 1)::DATE AS roll_date,
       e.roll_date AS last_date
FROM roll_expiration e
