-- Each product's cycle and years.
-- uses: product_cycles
SELECT symbol, product_name, priced_cycle, start_year AS first_year, max(try_cast(code[-4:] AS INT)) AS last_year,
       (length(priced_cycle) * (last_year - first_year + 1))::INT AS contract_count
FROM product_cycles JOIN contract_catalog ON code[:-5] = symbol || priced_cycle[-1]
WHERE regexp_full_match(code[-4:], '[0-9]{4}') AND regexp_full_match(priced_cycle, '[FGHJKMNQUVXZ]+')
  AND list_unique(string_split(priced_cycle, '')) = length(priced_cycle)
GROUP BY symbol, product_name, priced_cycle, start_year
HAVING start_year BETWEEN 1900 AND last_year
