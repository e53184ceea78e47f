-- The distinct typed rows that have a full key, with the time at which each first arrived.
SELECT station_id, fetched_at, station_reported_at, num_bikes_available, num_ebikes_available, num_bikes_disabled,
       num_docks_available, num_docks_disabled, is_installed, is_renting, is_returning, min(_ingested_at) AS known_since
FROM typed_status
WHERE trim(station_id, ' ') <> '' AND fetched_at IS NOT NULL
GROUP BY ALL
