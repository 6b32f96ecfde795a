-- The bar store once every notice has been applied.
-- uses: current_bars
SELECT * FROM current_bars
