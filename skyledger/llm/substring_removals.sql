WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
each_word AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
spelled AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM each_word
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
compared AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM spelled),
covered AS (
    SELECT row_id, place, word,
        bool_or(repeated IS TRUE) OVER (PARTITION BY row_id ORDER BY place ROWS 49 PRECEDING)
            AS gone
    FROM compared)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_id)
GROUP BY row_id, doc_id
