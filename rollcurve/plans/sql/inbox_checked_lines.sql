-- The non-empty data lines of the accepted files, with the reason why a line is bad.
-- uses: inbox_headers
WITH numbered AS (
    SELECT file_id, contract, headings, unnest(lines) AS raw_line, generate_subscripts(lines, 1)::INT AS line_no
    FROM inbox_headers WHERE is_accepted
), bound AS (
    SELECT *, list_append([fields[list_position(headings, h)]
                           FOR h IN ['Open', 'High', 'Low', 'Last', 'Settle', 'Volume']], fields[9]) AS texts
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM numbered WHERE line_no > 1 AND raw_line <> '')
)
SELECT *, CASE
    WHEN len(fields) <> len(headings) THEN 'field_count'
    WHEN NOT regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR starts_with(fields[1], '0000')
         OR try_cast(fields[1] AS DATE) IS NULL THEN 'bad_date'
    WHEN len([t FOR t IN texts IF NOT regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?|NA|NaN|')]) > 0 THEN 'bad_number'
END AS reason
FROM bound
