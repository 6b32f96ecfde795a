-- The dated chart report.
-- uses: report_pages chart_panels
SELECT DATE '2024-06-03' AS report_date, page_no, symbol, title, chart_panels.* EXCLUDE (series)
FROM report_pages JOIN chart_panels ON series = symbol
