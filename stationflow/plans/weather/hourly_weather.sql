WITH downloads AS (
    SELECT file_path, modified_at, unnest(from_json(doc, '{"latitude": "DOUBLE", "longitude": "DOUBLE", "hourly": {
               "time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "wind_speed_10m": ["DOUBLE"],
               "precipitation": ["DOUBLE"]}}'))
    FROM weather_documents
    WHERE file_path LIKE 'weather/observed/%'
), readings AS (
    SELECT latitude, longitude, timezone('UTC', try_cast(hourly.time[i] AS TIMESTAMP)) AS obs_hour_utc,
           hourly.temperature_2m[i] AS temperature_c, hourly.wind_speed_10m[i] AS wind_speed_kmh,
           hourly.precipitation[i] AS precipitation_mm, modified_at AS retrieved_at_utc
    FROM (SELECT *, generate_subscripts(hourly.time, 1) AS i FROM downloads)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND obs_hour_utc IS NOT NULL
      AND coalesce(temperature_c, wind_speed_kmh, precipitation_mm) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude, obs_hour_utc ORDER BY modified_at DESC, file_path DESC,
        i) = 1
)
SELECT *,
       coalesce(temperature_c < -30 OR temperature_c > 45 OR wind_speed_kmh < 0 OR precipitation_mm < 0, false)
           AS is_implausible,
       coalesce(date_sub('hour', lag(obs_hour_utc) OVER (PARTITION BY latitude, longitude ORDER BY obs_hour_utc),
           obs_hour_utc) - 1, 0)
           AS missing_hours_before
FROM readings
