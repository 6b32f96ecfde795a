-- Where each schedule stopped, ran backwards or skipped.
-- uses: chain_links rule_rolls holding_segments stitched_series
WITH rolls AS (
    SELECT symbol, roll_rule, count(*) FILTER (is_kept) AS kept, max(roll_date) FILTER (seq = repeat_seq) AS stop_date,
           count(*) FILTER (is_kept AND roll_date < previous_date) AS backward
    FROM (SELECT *, repeat_seq IS NULL OR seq < repeat_seq - 1 AS is_kept FROM rule_rolls) GROUP BY ALL
)
SELECT symbol, roll_rule, chain_length, coalesce(kept, 0)::INT AS kept_rolls, stop_date,
       coalesce(backward, 0)::INT AS backward_rolls, (kept_rolls + 1 - held)::INT AS skipped_count,
       series_end, (chain_end - series_end)::INT AS days_lost
FROM (SELECT symbol, count(*)::INT AS chain_length, max(last_date) AS chain_end FROM chain_links GROUP BY ALL)
JOIN (SELECT symbol, roll_rule, count(*) AS held FROM holding_segments GROUP BY ALL) USING (symbol)
JOIN (SELECT symbol, roll_rule, max(trade_date) AS series_end FROM stitched_series GROUP BY ALL)
     USING (symbol, roll_rule)
LEFT JOIN rolls USING (symbol, roll_rule)
