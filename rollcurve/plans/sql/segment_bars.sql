-- The bars of each held contract from its roll-in on.
-- uses: holding_segments chain_bars
SELECT * FROM holding_segments JOIN chain_bars USING (symbol, seq, contract)
WHERE roll_in IS NULL OR trade_date >= roll_in
