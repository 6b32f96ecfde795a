-- Each run's files by header line.
-- uses: inbox_headers
SELECT run_id, lines[1] AS header_line, len(headings)::INT AS field_count, headings[9] AS interest_header,
       is_accepted, count(*) AS file_count
FROM inbox_headers
GROUP BY ALL
