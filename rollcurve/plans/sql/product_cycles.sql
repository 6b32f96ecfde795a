-- The products, chained along their priced months.
SELECT symbol, product_name, priced_cycle, start_year FROM products
