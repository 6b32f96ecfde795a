-- Runs of trading days on which a contract has no bar.
-- uses: canonical_bars contract_lifetimes
WITH days AS (
    SELECT DISTINCT symbol, trade_date, dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date) AS day_no
    FROM canonical_bars
), missed AS (
    SELECT symbol, contract, trade_date, day_no - row_number() OVER (PARTITION BY contract ORDER BY day_no) AS run
    FROM contract_lifetimes JOIN days USING (symbol) ANTI JOIN canonical_bars USING (contract, trade_date)
    WHERE trade_date BETWEEN first_date AND last_date
)
SELECT symbol, contract, min(trade_date) AS first_missing, max(trade_date) AS last_missing,
       count(*)::INT AS missing_days
FROM missed GROUP BY symbol, contract, run
