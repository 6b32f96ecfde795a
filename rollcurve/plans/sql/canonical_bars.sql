-- The bars of each contract's newest file.
-- uses: current_bars
SELECT * EXCLUDE (file_id) FROM current_bars
