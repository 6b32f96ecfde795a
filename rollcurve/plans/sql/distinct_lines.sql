-- Each delivered line once, with NaN as null.
SELECT DISTINCT symbol, contract, line_no, file_id, trade_date,
       if(isnan(open_price), NULL, open_price) AS open_price,
       if(isnan(high_price), NULL, high_price) AS high_price,
       if(isnan(low_price), NULL, low_price) AS low_price,
       if(isnan(last_price), NULL, last_price) AS last_price,
       if(isnan(price_change), NULL, price_change) AS price_change,
       if(isnan(settle_price), NULL, settle_price) AS settle_price,
       if(isnan(volume), NULL, volume) AS volume,
       if(isnan(open_interest), NULL, open_interest) AS open_interest
FROM contract_bars
