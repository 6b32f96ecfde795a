-- The averages of four spans, summed in full at each close and carried over the rows without one.
-- uses: averaged_closes
WITH numbered AS (
    SELECT symbol, trade_date, close_price, span, (span - 1) / (span + 1) AS k,
           row_number() OVER (PARTITION BY symbol, span ORDER BY trade_date) AS n
    FROM averaged_closes, (VALUES (5), (20), (50), (200)) spans(span)
), at_closes AS (
    SELECT t.symbol, t.span, t.n, weighted_avg(j.close_price, pow(t.k, t.n - j.n)) AS average
    FROM numbered t JOIN numbered j ON j.symbol = t.symbol AND j.span = t.span AND j.n <= t.n
    WHERE t.close_price IS NOT NULL AND j.close_price IS NOT NULL
    GROUP BY t.symbol, t.span, t.n HAVING count(*) >= t.span
)
SELECT symbol, trade_date, close_price, span,
       last_value(average IGNORE NULLS) OVER (PARTITION BY symbol, span ORDER BY n) AS ema
FROM numbered LEFT JOIN at_closes USING (symbol, span, n)
