-- The days whose bar is not the due contract's.
-- uses: stitched_series holding_segments canonical_bars
WITH days AS (
    SELECT symbol, roll_rule, trade_date, arg_max(h.contract, seq) AS due_contract,
           s.contract AS shown_contract, close_price AS shown_close
    FROM stitched_series s JOIN holding_segments h USING (symbol, roll_rule)
    WHERE roll_in IS NULL OR roll_in <= trade_date
    GROUP BY ALL
)
SELECT days.*, b.close_price AS due_close, shown_close - b.close_price AS jump
FROM days ASOF LEFT JOIN (SELECT * FROM canonical_bars WHERE close_price IS NOT NULL) b
     ON b.contract = due_contract AND days.trade_date > b.trade_date
WHERE due_contract <> shown_contract
