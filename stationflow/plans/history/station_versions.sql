WITH variants AS (
    SELECT DISTINCT station_id, fetched_at AS info_at, name AS station_name, capacity,
           CASE WHEN NOT _has_invalid_coordinates AND i.lon IS NOT NULL THEN i.lat END AS lat,
           CASE WHEN NOT _has_invalid_coordinates AND i.lat IS NOT NULL THEN i.lon END AS lon
    FROM typed_info AS i
    WHERE trim(station_id, ' ') <> '' AND fetched_at IS NOT NULL
), agreed AS (
    SELECT * FROM variants QUALIFY count(*) OVER (PARTITION BY station_id, info_at) = 1
)
SELECT station_id, info_at, lead(info_at) OVER (PARTITION BY station_id ORDER BY info_at) AS next_info_at,
       station_name, capacity, lat, lon
FROM agreed
