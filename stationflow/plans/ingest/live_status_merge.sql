WITH offered AS (
    SELECT b.*, coalesce(feed_last_updated, r.fetched_at) AS snapshot_ts, run_id, run_at
    FROM bronze_status_ingest AS b JOIN status_runs AS r ON run_id = _source_file
    WHERE status = 'OK' AND station_id IS NOT NULL
)
SELECT station_id, snapshot_ts,
       CASE WHEN regexp_full_match(last_reported, '\d{1,10}')
           THEN to_timestamp(last_reported::BIGINT) END AS last_reported,
       CASE WHEN COLUMNS('^(num_[bed]|is_).*') = 'true' THEN 1
            WHEN COLUMNS('^(num_[bed]|is_).*') = 'false' THEN 0
            WHEN regexp_full_match(COLUMNS('^(num_[bed]|is_).*'), '[+-]?\d+')
            THEN try_cast(COLUMNS('^(num_[bed]|is_).*') AS INT) END AS "\0",
       fetched_at, run_id
FROM offered
QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_ts ORDER BY run_at, run_id, station_index) = 1
