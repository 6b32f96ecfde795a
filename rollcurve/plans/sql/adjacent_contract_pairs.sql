-- Each contract with the next one on their common dates.
-- uses: chain_bars
SELECT b.symbol, b.seq, b.trade_date, a.contract AS from_contract, b.contract AS to_contract,
       a.open_interest AS from_interest, b.open_interest AS to_interest,
       coalesce(b.open_interest > a.open_interest, false) AS is_crossover, b.close_price - a.close_price AS spread
FROM chain_bars a JOIN chain_bars b ON a.symbol = b.symbol AND a.seq + 1 = b.seq AND a.trade_date = b.trade_date
