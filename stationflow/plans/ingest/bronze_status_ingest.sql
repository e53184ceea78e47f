SELECT file_path AS _source_file, station_index,
       plain['station_id'] AS station_id, plain['legacy_id'] AS legacy_id, plain['last_reported'] AS last_reported,
       plain['num_bikes_available'] AS num_bikes_available, plain['num_ebikes_available'] AS num_ebikes_available,
       plain['num_bikes_disabled'] AS num_bikes_disabled, plain['num_docks_available'] AS num_docks_available,
       plain['num_docks_disabled'] AS num_docks_disabled, plain['num_scooters_available'] AS num_scooters_available,
       plain['num_scooters_unavailable'] AS num_scooters_unavailable,
       plain['is_installed'] AS is_installed, plain['is_renting'] AS is_renting, plain['is_returning'] AS is_returning,
       plain['eightd_has_available_keys'] AS eightd_has_available_keys,
       fetched_at_raw, feed_ts, poller_version, git_sha, fetched_at, snapshot_date
FROM feed_elements
WHERE feed = 'status'
