-- The words of each document that lie in a 13-word window of a benchmark item, for DuckDB.
WITH texts AS (
    SELECT row_number() OVER (ORDER BY is_item, id, text) AS n, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS length FROM texts WHERE is_item AND len(words) > 0
), places AS (
    SELECT n, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places
), windows AS (
    SELECT n, is_item, id, place, length, array_to_string(words[:length], ' ') AS passage
    FROM ahead JOIN lengths ON length <= len(words)
    WHERE NOT is_item OR length = least(n_words, 13)
), hits AS (
    SELECT doc.n, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.length)) AS place
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (n)
WHERE NOT is_item
GROUP BY n, id
