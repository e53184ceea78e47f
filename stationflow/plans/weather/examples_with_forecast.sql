WITH homes AS (
    SELECT station_id, location_id
    FROM station_versions JOIN weather_cell_lookup USING (station_id, lat, lon)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY info_at DESC) = 1
)
SELECT station_id, prediction_time_utc, eligible, empty_label, full_label, homes.location_id,
       valid_at_utc AS weather_valid_at_utc, retrieved_at_utc AS weather_retrieved_at_utc,
       temperature_2m, relative_humidity_2m, precipitation, snowfall, snow_depth, wind_speed_10m, cloud_cover
FROM grid_labels
LEFT JOIN homes USING (station_id)
LEFT JOIN forecast_hours AS f
    ON f.location_id = homes.location_id AND model = 'gfs_hrrr' AND retrieved_at_utc <= prediction_time_utc
   AND epoch(valid_at_utc) = 3600 * floor((epoch(prediction_time_utc) + 900) / 3600)
QUALIFY row_number() OVER (
    PARTITION BY station_id, prediction_time_utc ORDER BY retrieved_at_utc DESC, source_file DESC, hour_index
) = 1
