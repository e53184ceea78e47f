WITH sound AS (
    SELECT *, timezone('UTC', forecast_origin_utc) AS origin,
           list_count([*COLUMNS('.*_(f|in|mph)$')]) < 5 AS is_incomplete
    FROM judged_forecasts
    WHERE len(broken) = 0
), slots AS (
    SELECT origin, count(*) AS n, sum(is_incomplete::INT) AS incomplete, sum(is_fallback_weather_run::INT) AS fallback,
           count(*) OVER (PARTITION BY origin) AS horizons,
           count(DISTINCT (target_hour_utc, weather_lead_hours, is_fallback_weather_run, selected_model_run_utc,
                           selected_run_available_utc, selected_run_age_hours, selected_forecast_hours,
                           selected_weather_source, selected_raw_json_relative_path)) AS schedules
    FROM sound
    GROUP BY origin, forecast_horizon
), expected AS (
    SELECT unnest(generate_series(min(origin), max(origin), INTERVAL 1 HOUR)) AS origin,
           count(DISTINCT weather_request_class) AS classes
    FROM sound
)
SELECT year(origin)::INT AS origin_year, month(origin)::INT AS origin_month, count(DISTINCT origin) AS expected_origins,
       count(*) FILTER (n IS NULL) AS missing_origins, count(DISTINCT origin) * 6 * max(classes) AS expected_rows,
       coalesce(sum(n), 0)::BIGINT AS class_rows,
       count(DISTINCT origin) FILTER (horizons < 6) AS origins_lacking_horizons,
       count(*) FILTER (n < classes) AS slots_lacking_classes,
       count(*) FILTER (schedules > 1) AS slots_with_mixed_schedules,
       coalesce(sum(incomplete), 0)::BIGINT AS incomplete_rows, coalesce(sum(fallback), 0)::BIGINT AS fallback_rows
FROM expected LEFT JOIN slots USING (origin)
GROUP BY ALL
