-- One row per status file, judged as a collector run with a floor of five stations.
SELECT file_path AS run_id, modified_at AS run_at, fetched_at,
       CASE WHEN regexp_full_match(doc ->> '$.payload.last_updated', '\d{1,10}')
            THEN to_timestamp((doc ->> '$.payload.last_updated')::BIGINT) END AS feed_last_updated,
       len([1 FOR s IN stations IF json_extract_string(s, 'station_id') IS NOT NULL])::INT AS stations_in_payload,
       if(fetched_at IS NOT NULL AND stations_in_payload >= 5, 'OK', 'FAILED') AS status
FROM feed_files
WHERE feed = 'status'
