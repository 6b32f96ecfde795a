-- The whole outgoing and incoming bar of each roll.
-- uses: roll_gaps canonical_bars
SELECT symbol, roll_rule, seq, roll_in, side, contract, trade_date,
       open_price, high_price, low_price, close_price, volume, open_interest
FROM (
    SELECT roll_rule, seq, roll_in, 'incoming' AS side, contract, in_date AS trade_date FROM roll_gaps
    UNION ALL
    SELECT roll_rule, seq, roll_in, 'outgoing', from_contract, out_date FROM roll_gaps
) JOIN canonical_bars USING (contract, trade_date)
