-- Every bronze information row with its values typed, and whether any text could not be read.
WITH parsed AS (
    SELECT station_id, name, region_id, fetched_at, rental_methods, eightd_station_services, rental_uris, _source_file,
           CASE WHEN regexp_full_match(feed_ts, ' *\d{1,10} *')
               THEN to_timestamp(feed_ts::BIGINT) END AS feed_updated_at,
           try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon,
           CASE WHEN regexp_full_match(capacity, ' *[+-]?\d+ *') THEN try_cast(capacity AS INT) END AS capacity,
           CASE WHEN lower(trim(COLUMNS('.*(has_|waiver).*'), ' ')) IN ('1', 't', 'true', 'y', 'yes') THEN true
                WHEN lower(trim(COLUMNS('.*(has_|waiver).*'), ' ')) IN ('0', 'f', 'false', 'n', 'no')
                    THEN false END AS "\0",
           list_count([feed_ts, b.lat, b.lon, b.capacity, *COLUMNS('.*(has_|waiver).*')]) AS texts
    FROM bronze_info AS b
)
SELECT * EXCLUDE (texts),
       list_count([epoch(feed_updated_at), lat, lon, capacity])
           + list_count([*COLUMNS('.*(has_|waiver).*')]) < texts AS _has_parse_error,
       coalesce(isnan(lat) OR isnan(lon) OR abs(lat) > 90 OR abs(lon) > 180, false) AS _has_invalid_coordinates
FROM parsed
