-- The bad files and lines of the inbox.
-- uses: inbox_headers inbox_checked_lines
SELECT file_id, line_no, contract, reason, raw_line FROM inbox_checked_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 1, contract, if(body <> '', 'bad_header', 'no_body'), if(body <> '', lines[1], NULL)
FROM inbox_headers WHERE NOT is_accepted
