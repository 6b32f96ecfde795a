-- The stored contracts against the wanted ones.
-- uses: followed_contracts contract_lifetimes
SELECT contract, symbol, to_date, last_date,
       CASE WHEN last_date IS NULL THEN 'missing' WHEN to_date IS NULL THEN 'unwanted'
            ELSE ['ahead', 'current', 'behind'][sign(to_date - last_date) + 2] END AS status,
       (to_date - last_date)::INT AS days_behind
FROM (SELECT * FROM followed_contracts WHERE to_date IS NOT NULL) FULL JOIN contract_lifetimes USING (contract, symbol)
