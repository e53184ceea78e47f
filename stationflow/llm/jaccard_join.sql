-- The classes of documents whose three-word shingles are at least 90% similar, for DuckDB.
WITH RECURSIVE texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS n, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), shingles AS (
    SELECT DISTINCT n, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 3
), sizes AS (
    SELECT n, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (n) GROUP BY ALL
), shared AS (
    SELECT x.n AS a, y.n AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.n = a JOIN sizes y ON y.n = b
    WHERE 100 * common >= 90 * (x.size + y.size - common)
), reach AS (
    SELECT n, doc_id AS reached FROM sizes
    UNION
    SELECT b, reached FROM reach JOIN links ON a = n
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (n)
GROUP BY n, doc_id, size
