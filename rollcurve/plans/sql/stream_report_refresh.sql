-- The undated chart report after the inbox has been merged.
-- uses: canonical_bars=inbox_merge report_pages chart_panels
SELECT symbol, product_order, title, chart_panels.* EXCLUDE (series)
FROM report_pages JOIN chart_panels ON series = symbol
