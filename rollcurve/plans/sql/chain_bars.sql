-- The bars of each chain, with their contract's place in it.
-- uses: contract_chain canonical_bars
SELECT symbol, seq, contract, trade_date, open_price, high_price, low_price, close_price, volume, open_interest
FROM contract_chain JOIN canonical_bars USING (symbol, contract)
