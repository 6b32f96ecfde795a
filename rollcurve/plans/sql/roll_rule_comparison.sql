-- How the back-adjusted series of each two rules differ.
-- uses: adjusted_series
WITH pairs(rule_a, rule_b) AS (
    VALUES ('exp_month', 'expiration'), ('exp_month', 'open_interest'), ('expiration', 'open_interest')
)
SELECT symbol, rule_a, rule_b, count(a.contract || b.contract) AS common_days, count(*) - common_days AS lone_days,
       count(*) FILTER (a.contract <> b.contract) AS differing_days,
       avg(abs(a.close_price - b.close_price)) AS mean_abs_diff, max(abs(a.close_price - b.close_price)) AS max_abs_diff
FROM (SELECT * FROM adjusted_series JOIN pairs ON roll_rule = rule_a) a
FULL JOIN (SELECT * FROM adjusted_series JOIN pairs ON roll_rule = rule_b) b USING (symbol, rule_a, rule_b, trade_date)
GROUP BY symbol, rule_a, rule_b
