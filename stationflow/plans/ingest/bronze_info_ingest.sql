SELECT file_path AS _source_file, station_index,
       plain['station_id'] AS station_id, plain['external_id'] AS external_id, plain['short_name'] AS short_name,
       plain['name'] AS name, plain['region_id'] AS region_id, plain['station_type'] AS station_type,
       plain['lat'] AS lat, plain['lon'] AS lon, plain['capacity'] AS capacity, plain['has_kiosk'] AS has_kiosk,
       plain['electric_bike_surcharge_waiver'] AS electric_bike_surcharge_waiver,
       plain['eightd_has_key_dispenser'] AS eightd_has_key_dispenser,
       from_json(json_extract(element, 'rental_methods'), '["VARCHAR"]') AS rental_methods,
       from_json(json_extract(element, 'eightd_station_services'),
                 '[{"id": "VARCHAR", "service_type": "VARCHAR", "description": "VARCHAR"}]') AS eightd_station_services,
       from_json(json_extract(element, 'rental_uris'), '{"android": "VARCHAR", "ios": "VARCHAR"}') AS rental_uris,
       fetched_at_raw, feed_ts, poller_version, git_sha, fetched_at, snapshot_date
FROM feed_elements
WHERE feed = 'info'
