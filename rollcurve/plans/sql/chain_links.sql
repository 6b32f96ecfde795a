-- Each chain's contracts with their last dates.
-- uses: chain_bars
SELECT symbol, seq, contract, max(trade_date) AS last_date FROM chain_bars GROUP BY ALL
