WITH members AS (
    SELECT *, split_part(file_path, '/', 3) AS package,
           regexp_extract(file_path, '^weather/forecast/[^/]*/(.*)$', 1) AS relative_path
    FROM weather_documents
    WHERE file_path LIKE 'weather/forecast/%/%'
), entries AS (
    SELECT package, entry ->> 'path' AS relative_path, count(*) AS n,
           max(try_cast(entry ->> 'size' AS BIGINT)) AS size, max(entry ->> 'sha256') AS digest
    FROM (SELECT package, unnest(json_extract(doc, '$.files[*]')) AS entry FROM members
        WHERE relative_path = 'manifest.json')
    WHERE (entry ->> 'path') IS NOT NULL
    GROUP BY ALL
)
SELECT package, relative_path,
       CASE WHEN n IS NULL THEN 'unlisted'
            WHEN regexp_matches(relative_path, '^/|(^|/)\.\.(/|$)') THEN 'unsafe_path'
            WHEN n > 1 THEN 'listed_twice'
            WHEN body IS NULL THEN 'missing'
            WHEN size IS DISTINCT FROM strlen(body) THEN 'size_mismatch'
            WHEN digest IS DISTINCT FROM sha256(body) THEN 'hash_mismatch'
            ELSE 'ok' END AS verdict,
       strlen(body) AS actual_size
FROM entries FULL JOIN (SELECT * FROM members WHERE relative_path <> 'manifest.json') USING (package, relative_path)
