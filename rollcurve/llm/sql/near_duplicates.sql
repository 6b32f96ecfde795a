-- Each document's group of texts that share 85% of their three-word shingles, directly or through others.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY word_no ROWS 2 PRECEDING) AS shingle
    FROM words QUALIFY word_no >= least(n_words, 3)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS near, b.doc_id AS far FROM sized a JOIN sized b USING (shingle)
    GROUP BY near, far, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS near FROM documents
    UNION
    SELECT doc_id, far FROM reached JOIN links USING (near)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(near) AS component_id, min(near) = doc_id AS kept
FROM reached GROUP BY doc_id
