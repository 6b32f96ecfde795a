-- The days of the back-adjusted series that merging the inbox changes.
-- uses: chain_bars=old_and_new_chain_bars adjusted_series
WITH days AS (
    SELECT s.symbol.is_new, * REPLACE (s.symbol.product AS symbol)
    FROM adjusted_series s WHERE roll_rule = 'open_interest'
)
SELECT symbol, trade_date,
       CASE WHEN a.contract IS NULL THEN 'added' WHEN b.contract IS NULL THEN 'removed'
            WHEN a.contract <> b.contract THEN 'contract'
            WHEN a.raw_close IS DISTINCT FROM b.raw_close THEN 'corrected'
            WHEN abs(a.price_offset - b.price_offset) > 1e-6 THEN 'shifted' END AS change_kind,
       a.contract AS old_contract, b.contract AS new_contract, a.close_price AS old_close, b.close_price AS new_close
FROM (SELECT * FROM days WHERE NOT is_new) a FULL JOIN (SELECT * FROM days WHERE is_new) b USING (symbol, trade_date)
WHERE change_kind IS NOT NULL
