-- The two bars of each roll and their gap.
-- uses: segment_bars
WITH incoming AS (
    SELECT * FROM segment_bars WHERE roll_in IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, roll_rule, seq ORDER BY trade_date) = 1
), paired AS (
    SELECT i.symbol, i.roll_rule, i.seq, i.contract, i.from_contract, i.roll_in,
           o.trade_date AS out_date, o.close_price AS out_close, i.trade_date AS in_date, i.close_price AS in_close
    FROM incoming i
    LEFT JOIN segment_bars o ON o.symbol = i.symbol AND o.roll_rule = i.roll_rule
                            AND o.contract = i.from_contract AND o.trade_date >= i.roll_in
    QUALIFY row_number() OVER (PARTITION BY i.symbol, i.roll_rule, i.seq ORDER BY o.trade_date) = 1
)
SELECT *, coalesce(in_close - out_close, 0) AS gap,
       seq = max(seq) OVER (PARTITION BY symbol, roll_rule, in_date) AS is_applied
FROM paired
