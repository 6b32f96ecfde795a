-- How many words of each document lie in a 13-word window of a benchmark item, or in a whole shorter item.
WITH split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT doc_id, item_id, least(len(words), 13) AS width, unnest(words) AS word,
           generate_subscripts(words, 1) AS last_no
    FROM split
), endings AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id, item_id ORDER BY last_no ROWS 12 PRECEDING) AS passage
    FROM words
), hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.last_no - i.width, d.last_no)) AS word_no
    FROM endings d JOIN endings i ON d.word = i.word AND ends_with(' ' || d.passage, ' ' || i.passage)
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL AND i.last_no >= i.width
)
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
