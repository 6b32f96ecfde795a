-- The requests without a chain, and those with an unknown rule.
-- uses: request_bars
WITH judged AS (SELECT *, request_id IN (SELECT symbol FROM request_bars) AS is_served FROM series_requests)
SELECT request_id, CASE
    WHEN symbol IS NULL OR first_year IS NULL OR last_year IS NULL THEN 'missing_argument'
    WHEN month_cycle IS NULL OR NOT regexp_full_match(month_cycle, '[FGHJKMNQUVXZ]+')
         OR list_unique(string_split(month_cycle, '')) < length(month_cycle) THEN 'bad_cycle'
    WHEN first_year > last_year OR last_year < 0 OR first_year > 9999 THEN 'bad_years'
    ELSE 'no_contracts' END AS problem, is_served
FROM judged WHERE NOT is_served
UNION ALL
SELECT request_id, 'unknown_rule', is_served
FROM judged WHERE roll_rule IS NULL OR roll_rule NOT IN ('open_interest', 'exp_month', 'expiration')
