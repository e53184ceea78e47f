-- One row per archived feed file, with its document (null unless valid JSON) and envelope.
WITH documents AS (
    SELECT file_path, modified_at,
           regexp_extract(file_path, '(?:^|/)(status|info)_[^/]*\.json[^/]*$', 1) AS feed,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM archive_files
)
SELECT *,
       doc ->> '$.fetched_at' AS fetched_at_raw,
       doc ->> '$.feed_last_updated' AS feed_ts,
       doc ->> '$.version' AS poller_version,
       doc ->> '$.git_sha' AS git_sha,
       try_cast(fetched_at_raw AS TIMESTAMPTZ) AS fetched_at,
       timezone('UTC', fetched_at)::DATE AS snapshot_date,
       coalesce(json_extract(doc, '$.payload.data.stations[*]'), []) AS stations
FROM documents
WHERE feed <> ''
