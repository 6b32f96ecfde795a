-- Updating week by week and compacting must leave each contract's newest file.
-- uses: current_bars
SELECT * FROM current_bars
