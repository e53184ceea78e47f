WITH mean AS (
    SELECT round(avg(lat), 4) AS y, round(avg(lon), 4) AS x FROM standard_station_info
    JOIN cohort_selection USING (station_id)
), centre AS (
    SELECT if(x + y IS NULL, 40.7549, y) AS lat, if(x + y IS NULL, -73.984, x) AS lon FROM mean
), point AS (
    SELECT latitude, longitude
    FROM hourly_weather, centre
    ORDER BY sin(radians(latitude - lat) / 2) ^ 2
             + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2, latitude, longitude
    LIMIT 1
)
SELECT station_id, prediction_time_utc, empty_label, full_label,
       obs_hour_utc AS weather_hour_utc, temperature_c, wind_speed_kmh, precipitation_mm
FROM grid_labels
LEFT JOIN (SELECT * FROM hourly_weather JOIN point USING (latitude, longitude) WHERE NOT is_implausible)
    ON epoch(obs_hour_utc) = 3600 * (floor(epoch(prediction_time_utc) / 3600) - 1)
WHERE eligible = 1
