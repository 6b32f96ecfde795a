-- The bars of the contracts whose codes are safe file names.
-- uses: canonical_bars
SELECT * FROM canonical_bars WHERE regexp_full_match(contract, '[A-Z0-9_]{6,}')
