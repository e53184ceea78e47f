-- Every bronze status row with its values typed, and whether any text could not be read.
WITH parsed AS (
    SELECT station_id, legacy_id, fetched_at, _source_file, _ingested_at,
           CASE WHEN regexp_full_match(feed_ts, ' *\d{1,10} *')
               THEN to_timestamp(feed_ts::BIGINT) END AS feed_updated_at,
           CASE WHEN regexp_full_match(last_reported, ' *\d{1,10} *')
               THEN to_timestamp(last_reported::BIGINT) END AS reported_at,
           CASE WHEN regexp_full_match(COLUMNS('^num_.*'), ' *[+-]?\d+ *')
               THEN try_cast(COLUMNS('^num_.*') AS INT) END AS "\0",
           CASE WHEN lower(trim(COLUMNS('^(is_|eightd_).*'), ' ')) IN ('1', 't', 'true', 'y', 'yes') THEN true
                WHEN lower(trim(COLUMNS('^(is_|eightd_).*'), ' ')) IN ('0', 'f', 'false', 'n', 'no')
                    THEN false END AS "\0",
           list_count([feed_ts, last_reported, *COLUMNS('^(num_|is_|eightd_).*')]) AS texts
    FROM bronze_status
)
SELECT * EXCLUDE (texts),
       list_count([feed_updated_at, reported_at]) + list_count([*COLUMNS('^num_.*')])
           + list_count([is_installed, is_renting, is_returning, eightd_has_available_keys]) < texts
               AS _has_parse_error,
       nullif(reported_at, to_timestamp(86400)) AS station_reported_at
FROM parsed
