-- One bar per delivered file and date.
-- uses: distinct_lines
SELECT symbol, contract, trade_date, open_price, high_price, low_price,
       coalesce(last_price, settle_price) AS close_price, volume, open_interest, file_id
FROM distinct_lines
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, trade_date ORDER BY line_no DESC) = 1
