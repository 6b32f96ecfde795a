-- The products, chained along the months that a trader holds.
SELECT symbol, product_name, hold_cycle AS priced_cycle, start_year FROM products
