-- Runs of consecutive files that hold the same bar.
-- uses: ordered_files file_bars
SELECT contract, trade_date,
       row_number() OVER (PARTITION BY contract, trade_date ORDER BY min(file_no))::INT AS version_no,
       min(fetched_at) AS valid_from, arg_max_null(next_fetched_at, file_no) AS valid_to,
       open_price, high_price, low_price, close_price, volume, open_interest
FROM (
    SELECT *, file_no - row_number() OVER (
        PARTITION BY contract, trade_date, open_price, high_price, low_price, close_price, volume, open_interest
        ORDER BY file_no) AS run
    FROM file_bars JOIN ordered_files USING (contract, file_id)
)
GROUP BY contract, trade_date, run, open_price, high_price, low_price, close_price, volume, open_interest
