-- Each inbox file's lines and headings, and whether its layout is accepted.
WITH split AS (
    SELECT *, regexp_replace(string_split(file_path, '/')[-1], '\.csv$', '') AS contract,
           string_split(replace(regexp_replace(coalesce(body, ''), '^' || chr(65279), ''),
                                chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM inbox_files
)
SELECT *, len(headings) >= 9 AND headings[1] = 'Date'
          AND list_sort([h FOR h IN headings IF h IN ('Open', 'High', 'Low', 'Last', 'Settle', 'Volume')])
              = ['High', 'Last', 'Low', 'Open', 'Settle', 'Volume'] AS is_accepted
FROM (SELECT *, string_split(lines[1], ',') AS headings FROM split)
