-- The products that are linked, directly or not, by a weekly correlation of at least 0.7.
-- uses: weekly_changes
WITH RECURSIVE vectors AS (
    SELECT symbol, period_end, coalesce(change, 0) AS value
    FROM (SELECT symbol, DATE '2024-06-02' - 7 * back::INT AS period_end FROM products, range(80) weeks(back))
    LEFT JOIN weekly_changes USING (symbol, period_end)
    WINDOW product AS (PARTITION BY symbol)
    QUALIFY count(change) OVER product >= 40 AND min(value) OVER product < max(value) OVER product
), links AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS other FROM vectors a JOIN vectors b USING (period_end)
    WHERE a.symbol <> b.symbol GROUP BY ALL HAVING corr(a.value, b.value) >= 0.7
), reach AS (
    SELECT symbol, symbol AS reached FROM vectors
    UNION
    SELECT reach.symbol, links.other FROM reach JOIN links ON links.symbol = reach.reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach GROUP BY symbol
