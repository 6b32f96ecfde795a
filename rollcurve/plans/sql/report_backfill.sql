-- The chart report of each run date, from the files that had landed by then.
-- uses: chain_bars=known_chain_bars chart_panels
SELECT series.report_date,
       dense_rank() OVER (PARTITION BY series.report_date ORDER BY product_order, symbol)::INT AS page_no, symbol,
       coalesce(product_name, '') || ' (' || symbol || ')' || chr(10)
           || strftime(max(bar_date) FILTER (timeframe = 'daily') OVER (PARTITION BY series), '%m/%-d/%y')
           || chr(10) || 'Roll: open_interest' AS title,
       chart_panels.* EXCLUDE (series)
FROM chart_panels JOIN products ON series.product = symbol
