-- Every code that starts with a product's symbol.
SELECT symbol, code, length(code) = length(symbol) + 5 AS is_own, to_date
FROM products JOIN contract_catalog ON starts_with(code, symbol)
