-- The bars of each contract's newest file, with that file's id.
-- uses: file_bars ordered_files
SELECT * FROM file_bars WHERE file_id IN (SELECT file_id FROM ordered_files WHERE next_fetched_at IS NULL)
