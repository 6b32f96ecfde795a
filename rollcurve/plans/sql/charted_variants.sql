-- The six variants as series to chart.
-- uses: roll_variant_sweep
SELECT struct_pack(symbol, roll_rule, is_backadjusted) AS series, * FROM roll_variant_sweep
