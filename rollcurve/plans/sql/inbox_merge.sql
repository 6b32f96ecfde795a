-- The bars after each due contract's newest accepted inbox file has replaced it.
-- uses: current_bars contract_manifest inbox_headers inbox_ingest
WITH chosen AS (
    SELECT symbol, contract, file_id
    FROM inbox_headers JOIN contract_manifest USING (run_id, contract)
    WHERE is_accepted
    QUALIFY row_number() OVER (PARTITION BY contract ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT * EXCLUDE (file_id), false AS from_inbox FROM current_bars ANTI JOIN chosen USING (contract)
UNION ALL
SELECT symbol, contract, trade_date, open_price, high_price, low_price, coalesce(last_price, settle_price),
       volume, open_interest, true
FROM inbox_ingest JOIN chosen USING (file_id, contract)
QUALIFY row_number() OVER (PARTITION BY contract, trade_date ORDER BY line_no DESC) = 1
