-- Each request's series.
-- uses: chain_bars=request_bars roll_variant_sweep
SELECT request_id, trade_date, s.roll_rule AS rule_used, contract,
       open_price, high_price, low_price, close_price, volume, open_interest
FROM series_requests r JOIN roll_variant_sweep s ON s.symbol = r.request_id
WHERE s.roll_rule = if(r.roll_rule IN ('open_interest', 'exp_month'), r.roll_rule, 'expiration')
  AND s.is_backadjusted = coalesce(r.is_backadjusted, false)
