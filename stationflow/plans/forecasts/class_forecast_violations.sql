SELECT weather_request_class, forecast_origin_utc, forecast_horizon, unnest(broken) AS rule FROM judged_forecasts
