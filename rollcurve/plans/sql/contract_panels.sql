-- The panels of every single contract.
-- uses: charted_series=charted_contracts chart_panels
SELECT series AS contract, * EXCLUDE (series) FROM chart_panels
