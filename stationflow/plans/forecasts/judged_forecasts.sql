-- The distinct delivered forecasts, NaN read as null, each with the list of rules that it breaks.
WITH delivered AS (
    SELECT DISTINCT * EXCLUDE (forecast_temperature_f, forecast_precipitation_in, forecast_rain_in,
                               forecast_snowfall_in, forecast_wind_speed_mph),
           CASE WHEN NOT isnan(COLUMNS('.*_(f|in|mph)$')) THEN COLUMNS('.*_(f|in|mph)$') END AS "\0"
    FROM class_forecasts
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY weather_request_class, forecast_origin_utc, forecast_horizon) AS variants
    FROM delivered
)
SELECT * EXCLUDE (variants), [rule FOR rule IN [
    if(list_count([weather_request_class, forecast_horizon, selected_run_age_hours, weather_lead_hours,
        selected_forecast_hours,
                   representative_location_id, request_latitude, request_longitude, model_grid_latitude,
                   model_grid_longitude]) < 10
       OR list_count([forecast_origin_utc, target_hour_utc, valid_time_utc, selected_model_run_utc,
           selected_run_available_utc]) < 5
       OR is_fallback_weather_run IS NULL OR selected_weather_source IS NULL OR selected_raw_json_relative_path IS NULL,
       'missing_metadata', NULL),
    if(variants > 1, 'conflicting_key', NULL),
    if(forecast_horizon NOT IN (1, 2, 3, 4, 5, 6), 'bad_horizon', NULL),
    if(epoch_us(forecast_origin_utc) % 3600000000 <> 0, 'origin_off_hour', NULL),
    if(target_hour_utc <> forecast_origin_utc + to_hours(forecast_horizon) OR target_hour_utc <> valid_time_utc
       OR target_hour_utc <> selected_model_run_utc + to_hours(weather_lead_hours), 'target_mismatch', NULL),
    if(forecast_origin_utc <> selected_model_run_utc + to_hours(selected_run_age_hours), 'age_mismatch', NULL),
    if(selected_run_available_utc <> selected_model_run_utc + to_hours(7), 'delay_mismatch', NULL),
    if(selected_run_available_utc > forecast_origin_utc, 'available_after_origin', NULL),
    if(weather_lead_hours < 0 OR weather_lead_hours >= selected_forecast_hours, 'lead_out_of_range', NULL)
] IF rule IS NOT NULL] AS broken
FROM counted
