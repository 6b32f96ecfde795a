-- The chain bars before and after the inbox is merged, with side and symbol in the place of a symbol.
-- uses: contract_chain canonical_bars inbox_merge
SELECT struct_pack(is_new, product := c.symbol) AS symbol,
       dense_rank() OVER (PARTITION BY is_new, c.symbol ORDER BY chain_pos)::INT - 1 AS seq,
       contract, trade_date, open_price, high_price, low_price, close_price, volume, open_interest
FROM (SELECT *, false AS is_new FROM canonical_bars UNION ALL SELECT * EXCLUDE (from_inbox), true FROM inbox_merge)
JOIN contract_chain c USING (contract)
