-- The open-interest series, scaled by the product of the close ratios of all later rolls.
-- uses: continuous_series roll_gaps
SELECT * REPLACE (open_price * price_factor AS open_price, high_price * price_factor AS high_price,
                  low_price * price_factor AS low_price, close_price * price_factor AS close_price)
FROM (
    SELECT *, coalesce((
        SELECT product(in_close / out_close) FROM roll_gaps g
        WHERE g.symbol = s.symbol AND roll_rule = 'open_interest' AND is_applied
          AND in_date > trade_date AND in_close > 0 AND out_close > 0), 1) AS price_factor
    FROM continuous_series s
)
