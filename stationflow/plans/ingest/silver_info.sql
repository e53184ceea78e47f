SELECT station_id, name, region_id, fetched_at, feed_updated_at, lat, lon, capacity,
       has_kiosk, electric_bike_surcharge_waiver, eightd_has_key_dispenser, _has_parse_error,
       station_id IS NULL OR name IS NULL OR lat IS NULL OR lon IS NULL
           OR fetched_at IS NULL OR feed_updated_at IS NULL AS _required_value_missing,
       coalesce(capacity < 0, false) AS _has_negative_capacity,
       _has_invalid_coordinates, _source_file
FROM typed_info
