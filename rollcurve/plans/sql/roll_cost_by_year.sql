-- The applied gaps per year.
-- uses: roll_gaps
SELECT *, sum(gap_sum) OVER (PARTITION BY symbol, roll_rule ORDER BY roll_year) AS gap_to_date
FROM (
    SELECT symbol, roll_rule, year(in_date)::INT AS roll_year, count(*) AS roll_count,
           count(*) FILTER (gap > 0) AS dearer_count, count(*) FILTER (gap < 0) AS cheaper_count, sum(gap) AS gap_sum
    FROM roll_gaps WHERE is_applied GROUP BY ALL
)
