-- What is left of each document without the words of 35-word windows that occur twice or more.
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT *, if(word_no + 34 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), marked AS (
    SELECT doc_id, word, word_no,
           bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 34 PRECEDING) AS is_removed
    FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
