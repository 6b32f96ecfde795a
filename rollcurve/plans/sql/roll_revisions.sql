-- The rolls of each run date that the next one moved or withdrew.
-- uses: chain_bars=known_chain_bars open_interest_schedule
WITH steps AS (
    SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS revised_on FROM load_runs GROUP BY run_date
)
SELECT a.symbol.product AS symbol, a.from_contract, a.to_contract, revised_on,
       a.roll_date AS old_date, b.roll_date AS new_date
FROM open_interest_schedule a
JOIN steps ON run_date = a.symbol.report_date
LEFT JOIN open_interest_schedule b
       ON b.symbol.report_date = revised_on AND b.from_contract = a.from_contract AND b.to_contract = a.to_contract
WHERE revised_on IS NOT NULL AND a.roll_date IS DISTINCT FROM b.roll_date
