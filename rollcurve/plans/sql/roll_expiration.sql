-- Rolls on the outgoing contract's last date.
-- uses: chain_links
SELECT b.symbol, b.seq, a.contract AS from_contract, b.contract AS to_contract, a.last_date AS roll_date
FROM chain_links a JOIN chain_links b ON a.symbol = b.symbol AND a.seq + 1 = b.seq
