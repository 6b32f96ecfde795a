-- The first and last five rows of each series.
-- uses: continuous_series
WITH numbered AS (
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS row_no,
           count(*) OVER (PARTITION BY symbol) AS series_rows, * EXCLUDE (symbol)
    FROM continuous_series
)
SELECT symbol, 'head' AS side, * EXCLUDE (symbol) FROM numbered WHERE row_no < 5
UNION ALL
SELECT symbol, 'tail', * EXCLUDE (symbol) FROM numbered WHERE row_no >= series_rows - 5
