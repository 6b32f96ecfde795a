-- The chart report after the inbox has been merged.
-- uses: canonical_bars=inbox_merge market_report
SELECT * REPLACE (DATE '2024-06-26' AS report_date) FROM market_report
