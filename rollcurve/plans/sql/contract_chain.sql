-- Each product's contracts in chain order.
-- uses: product_spec canonical_bars
WITH entries AS (
    SELECT symbol, symbol || priced_cycle[place] || year AS contract, priced_cycle[place] AS month_code,
           year::INT AS contract_year,
           row_number() OVER (PARTITION BY symbol ORDER BY year, place)::INT - 1 AS chain_pos
    FROM product_spec, range(first_year, last_year + 1) years(year), range(1, length(priced_cycle) + 1) places(place)
), linked AS (
    SELECT contract, row_number() OVER along::INT - 1 AS seq, lead(contract) OVER along AS next_contract
    FROM entries SEMI JOIN canonical_bars USING (contract)
    WINDOW along AS (PARTITION BY symbol ORDER BY chain_pos)
)
SELECT symbol, chain_pos, contract, month_code, contract_year, seq IS NOT NULL AS has_bars, seq, next_contract
FROM entries LEFT JOIN linked USING (contract)
