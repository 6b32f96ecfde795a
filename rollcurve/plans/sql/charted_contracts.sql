-- The single contracts as series to chart.
-- uses: canonical_bars
SELECT contract AS series, * FROM canonical_bars
