SELECT station_id, forecast_origin_utc, forecast_horizon, weather_request_class, distance_km, target_hour_utc,
       forecast_temperature_f, forecast_precipitation_in, forecast_rain_in, forecast_snowfall_in,
       forecast_wind_speed_mph,
       weather_forecast_has_missing
FROM station_class_mapping JOIN class_forecast_publish USING (weather_request_class)
WHERE within_limit
