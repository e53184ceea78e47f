SELECT * EXCLUDE (known_since) FROM keyed_polls QUALIFY count(*) OVER (PARTITION BY station_id, fetched_at) = 1
