SELECT station_id, forecast_origin_utc, forecast_horizon, target_hour_utc,
       forecast_temperature_f, forecast_precipitation_in, forecast_rain_in, forecast_snowfall_in,
       forecast_wind_speed_mph,
       archive_publications_last_3h IS NOT NULL AS has_subway_link, recent_event_count, recent_suspended_event_count,
       recent_severe_delays_event_count, recent_delays_event_count, latest_publication_age_minutes
FROM station_forecasts LEFT JOIN station_alert_features USING (station_id, forecast_origin_utc)
WHERE forecast_horizon <= 3 AND forecast_origin_utc IN (SELECT hour_utc FROM study_hours)
  AND forecast_origin_utc + INTERVAL 3 HOUR IN (SELECT hour_utc FROM study_hours)
