-- The reported products with their page numbers and titles.
-- uses: continuous_series
SELECT symbol, product_order, row_number() OVER (ORDER BY product_order, symbol)::INT AS page_no, as_of,
       coalesce(product_name, '') || ' (' || symbol || ')' || chr(10) || strftime(as_of, '%m/%-d/%y')
           || chr(10) || 'Roll: open_interest' AS title
FROM products JOIN (SELECT symbol, max(trade_date) AS as_of FROM continuous_series GROUP BY symbol) USING (symbol)
