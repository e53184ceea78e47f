WITH records AS (
    SELECT trim(i.station_id, ' ') AS id, fetched_at, {'name': name, 'lat': lat, 'lon': lon} AS details,
           lat IS NOT NULL AND lon IS NOT NULL AND NOT _has_invalid_coordinates AS is_placed,
           CASE WHEN is_placed THEN (round(lat::VARCHAR::DECIMAL(30, 20), 5),
               round(lon::VARCHAR::DECIMAL(30, 20), 5)) END AS place,
           fetched_at = max(fetched_at) OVER (PARTITION BY id) AS is_latest
    FROM typed_info AS i
    WHERE id <> '' AND fetched_at IS NOT NULL
), summary AS (
    SELECT id, max(fetched_at) AS latest_at, any_value(details) FILTER (is_latest) AS latest,
           count(DISTINCT details) FILTER (is_latest) > 1 AS has_conflict,
           bool_or(is_latest AND NOT is_placed) AS invalid_coordinates, count(DISTINCT place) AS location_versions
    FROM records
    GROUP BY id
)
SELECT id AS station_id, latest_at, CASE WHEN NOT has_conflict THEN latest.name END AS station_name,
       CASE WHEN NOT has_conflict AND NOT invalid_coordinates THEN latest.lat END AS lat,
       CASE WHEN NOT has_conflict AND NOT invalid_coordinates THEN latest.lon END AS lon,
       has_conflict, invalid_coordinates, location_versions, location_versions > 1 AS is_relocated
FROM summary
