-- The catalog codes that are a product's symbol and five more characters.
SELECT symbol, code AS contract, from_date, to_date
FROM products JOIN contract_catalog ON starts_with(code, symbol) AND length(code) = length(symbol) + 5
