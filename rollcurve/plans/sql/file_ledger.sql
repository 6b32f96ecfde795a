-- The ledger of inbox files.
-- uses: inbox_headers inbox_ingest inbox_quarantine
SELECT file_id, run_id, contract, is_accepted, coalesce(good, 0) AS good_lines, coalesce(bad, 0) AS bad_lines,
       first_date, last_date
FROM inbox_headers
LEFT JOIN (SELECT file_id, count(*) AS good, min(trade_date) AS first_date, max(trade_date) AS last_date
           FROM inbox_ingest GROUP BY file_id) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS bad FROM inbox_quarantine GROUP BY file_id) USING (file_id)
