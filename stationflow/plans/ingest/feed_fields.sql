-- One row per field of every archived station record, with its actual and its declared shape.
WITH declared(feed, field_name, declared_shape) AS (
    SELECT 'status', unnest([
        'station_id', 'legacy_id', 'last_reported', 'num_bikes_available', 'num_ebikes_available',
        'num_bikes_disabled', 'num_docks_available', 'num_docks_disabled', 'num_scooters_available',
        'num_scooters_unavailable', 'is_installed', 'is_renting', 'is_returning', 'eightd_has_available_keys'
    ]), 'PRIMITIVE'
    UNION ALL
    SELECT 'info', unnest([
        'station_id', 'external_id', 'short_name', 'name', 'region_id', 'station_type', 'lat', 'lon', 'capacity',
        'has_kiosk', 'electric_bike_surcharge_waiver', 'eightd_has_key_dispenser'
    ]), 'PRIMITIVE'
    UNION ALL SELECT 'info', unnest(['rental_methods', 'eightd_station_services']), 'ARRAY'
    UNION ALL SELECT 'info', 'rental_uris', 'OBJECT'
), found AS (
    SELECT feed, file_path, modified_at, fetched_at, element, unnest(json_keys(element)) AS field_name
    FROM feed_elements
)
SELECT * EXCLUDE (element), json_type(json_extract(element, field_name)) AS json_kind,
       CASE WHEN json_kind IN ('OBJECT', 'ARRAY') THEN json_kind WHEN json_kind <> 'NULL' THEN 'PRIMITIVE' END AS shape
FROM found LEFT JOIN declared USING (feed, field_name)
