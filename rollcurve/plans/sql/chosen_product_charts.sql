-- The requested pages of the variant report, with other daily labels.
-- uses: variant_report
WITH choices AS (
    SELECT symbol, if(roll_rule IN ('open_interest', 'exp_month'), roll_rule, 'expiration') AS roll_rule,
           coalesce(is_backadjusted, false) AS is_backadjusted
    FROM series_requests
)
SELECT * EXCLUDE (page_no)
       REPLACE (if(timeframe = 'daily' AND x % 11 = 0, strftime(bar_date, '%m_%d_%y'), axis_label) AS axis_label)
FROM variant_report SEMI JOIN choices USING (symbol, roll_rule, is_backadjusted)
