-- The bars of each request's chain, with the request's id in the place of a symbol.
-- uses: canonical_bars
SELECT request_id AS symbol,
       dense_rank() OVER (PARTITION BY request_id
                          ORDER BY contract[-4:], instr(month_cycle, contract[-5]))::INT - 1 AS seq,
       contract, trade_date, open_price, high_price, low_price, close_price, volume, open_interest
FROM series_requests JOIN canonical_bars USING (symbol)
WHERE regexp_full_match(month_cycle, '[FGHJKMNQUVXZ]+')
  AND list_unique(string_split(month_cycle, '')) = length(month_cycle)
  AND regexp_full_match(contract[-5:], '[A-Z][0-9]{4}') AND contains(month_cycle, contract[-5])
  AND try_cast(contract[-4:] AS INT) BETWEEN first_year AND last_year
