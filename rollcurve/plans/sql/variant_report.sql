-- Six pages of panels per product.
-- uses: charted_series=charted_variants chart_panels
SELECT symbol, roll_rule, is_backadjusted,
       dense_rank() OVER (PARTITION BY symbol ORDER BY
           list_position(['expiration', 'open_interest', 'exp_month'], roll_rule), is_backadjusted)::INT AS page_no,
       coalesce(product_name, '') || ' (' || symbol || ') ' || chr(10) || ' Roll: ' || roll_rule
           || if(is_backadjusted, ', backadjusted', '') AS title,
       panels.* EXCLUDE (symbol, roll_rule, is_backadjusted)
FROM (SELECT unnest(series), * EXCLUDE (series) FROM chart_panels) panels JOIN products USING (symbol)
