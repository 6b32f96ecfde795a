-- The bars that differ between each file and the one before it.
-- uses: ordered_files file_bars
WITH bars AS (
    SELECT *, [open_price, high_price, low_price, close_price, volume, open_interest] AS bar FROM file_bars
), pairs AS (
    SELECT contract, file_id, previous_file_id FROM ordered_files WHERE previous_file_id IS NOT NULL
)
SELECT file_id, trade_date, contract, previous_file_id,
       CASE WHEN a.bar IS NULL THEN 'added' WHEN b.bar IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       a.bar[4] AS old_close, b.bar[4] AS new_close, a.bar[6] AS old_interest, b.bar[6] AS new_interest
FROM (SELECT pairs.*, trade_date, bar FROM pairs JOIN bars ON bars.file_id = pairs.previous_file_id) a
FULL JOIN (SELECT pairs.*, trade_date, bar FROM pairs JOIN bars ON bars.file_id = pairs.file_id) b
     USING (contract, file_id, previous_file_id, trade_date)
WHERE a.bar IS DISTINCT FROM b.bar
