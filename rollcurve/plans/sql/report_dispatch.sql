-- The mailer's index of the report.
-- uses: report_pages product_spec
SELECT symbol, DATE '2024-06-03' AS report_date, 'Chart Package for 2024-06-03' AS subject,
       '2024-06-03.pdf' AS file_name,
       CASE WHEN page_no IS NOT NULL THEN 'reported'
            WHEN symbol IN (SELECT symbol FROM product_spec) THEN 'no_bars' ELSE 'no_spec' END AS status,
       page_no, as_of, title
FROM products LEFT JOIN report_pages USING (symbol)
