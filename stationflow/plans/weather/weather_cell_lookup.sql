WITH places AS (SELECT DISTINCT station_id, lat, lon FROM station_versions WHERE lat IS NOT NULL),
nearest AS (
    SELECT places.*, location_id,
           2 * 6371.0088 * asin(sqrt(sin(radians(latitude - lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2)) AS distance_km
    FROM weather_cells, places
    WHERE distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY station_id, lat, lon ORDER BY distance_km, location_id) = 1
)
SELECT *, location_id IS NOT NULL AND rank() OVER (PARTITION BY location_id ORDER BY lat, lon) = 1 AS is_representative
FROM places LEFT JOIN nearest USING (station_id, lat, lon)
