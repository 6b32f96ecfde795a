-- Each file once, numbered in its contract's order of fetching.
SELECT contract, file_id, fetched_at, row_number() OVER fetches AS file_no,
       lag(file_id) OVER fetches AS previous_file_id, lead(fetched_at) OVER fetches AS next_fetched_at
FROM (SELECT DISTINCT * FROM deliveries)
WINDOW fetches AS (PARTITION BY contract ORDER BY fetched_at, file_id)
