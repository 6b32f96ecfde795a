-- Each contract's newest line with a close.
-- uses: distinct_lines
SELECT l.contract, symbol, trade_date, coalesce(last_price, settle_price) AS close_price, volume, open_interest,
       file_id, fetched_at
FROM distinct_lines l JOIN deliveries USING (file_id)
WHERE trade_date IS NOT NULL AND close_price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY l.contract ORDER BY trade_date DESC, fetched_at DESC, file_id DESC, line_no DESC) = 1
