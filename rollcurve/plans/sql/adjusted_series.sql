-- Each rule's back-adjusted series, with the unadjusted close.
-- uses: stitched_series roll_gaps
SELECT * REPLACE (open_price + price_offset AS open_price, high_price + price_offset AS high_price,
                  low_price + price_offset AS low_price, close_price + price_offset AS close_price)
FROM (
    SELECT s.*, coalesce(g.gap, 0) AS gap, coalesce(sum(g.gap) OVER later, 0) AS price_offset,
           s.close_price AS raw_close
    FROM stitched_series s
    LEFT JOIN (SELECT * FROM roll_gaps WHERE is_applied) g
           ON g.symbol = s.symbol AND g.roll_rule = s.roll_rule AND g.in_date = s.trade_date
    WINDOW later AS (PARTITION BY s.symbol, s.roll_rule ORDER BY trade_date
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
