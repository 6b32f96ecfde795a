-- The good lines of the inbox, typed.
-- uses: inbox_checked_lines
SELECT file_id, line_no, contract, try_cast(fields[1] AS DATE) AS trade_date,
       v[1] AS open_price, v[2] AS high_price, v[3] AS low_price, v[4] AS last_price,
       v[5] AS settle_price, v[6] AS volume, v[7] AS open_interest
FROM (SELECT *, [nullif(try_cast(t AS DOUBLE), 'NaN') FOR t IN texts] AS v FROM inbox_checked_lines)
WHERE reason IS NULL
