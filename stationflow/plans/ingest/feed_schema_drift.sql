WITH findings AS (
    SELECT feed, if(declared_shape IS NULL, 'new_field', 'wrong_shape') AS finding, field_name,
           file_path, modified_at, 1 AS records
    FROM feed_fields
    WHERE declared_shape IS NULL OR shape <> declared_shape
    UNION ALL
    SELECT feed, 'unreadable_file', '', file_path, modified_at, 0 FROM feed_files WHERE doc IS NULL
)
SELECT feed, finding, field_name, count(DISTINCT file_path) AS files, sum(records)::BIGINT AS records,
       min(modified_at) AS first_seen_at, max(modified_at) AS last_seen_at
FROM findings
GROUP BY ALL
