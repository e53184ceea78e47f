SELECT station_id, fetched_at, name,
       CASE WHEN regexp_full_match(capacity, ' *[+-]?\d+ *') THEN try_cast(capacity AS INT) END AS capacity,
       try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon
FROM bronze_info_ingest
WHERE station_id IS NOT NULL AND fetched_at IS NOT NULL
QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY snapshot_date)
    AND row_number() OVER (PARTITION BY station_id, fetched_at ORDER BY _source_file, station_index) = 1
