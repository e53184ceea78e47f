WITH clocked AS (SELECT *, timezone('America/New_York', prediction_time_utc) AS wall FROM grid_states)
SELECT station_id, prediction_time_utc, num_bikes_available, num_ebikes_available, num_bikes_disabled,
       num_docks_available, num_docks_disabled, capacity,
       (num_bikes_available = 0)::INT AS is_empty_now, (num_docks_available = 0)::INT AS is_full_now,
       num_bikes_available - lag(num_bikes_available, 1) OVER w AS d_bikes_15,
       num_docks_available - lag(num_docks_available, 1) OVER w AS d_docks_15,
       num_bikes_available - lag(num_bikes_available, 2) OVER w AS d_bikes_30,
       num_docks_available - lag(num_docks_available, 2) OVER w AS d_docks_30,
       num_bikes_available - lag(num_bikes_available, 4) OVER w AS d_bikes_60,
       num_docks_available - lag(num_docks_available, 4) OVER w AS d_docks_60,
       hour(wall)::INT AS hour_local, (dayofweek(wall) + 1)::INT AS dow_local, (isodow(wall) >= 6)::INT AS is_weekend,
       num_bikes_available / nullif(num_bikes_available::BIGINT + num_docks_available, 0) AS fill_ratio,
       num_ebikes_available / nullif(num_bikes_available, 0) AS ebike_share,
       (epoch(prediction_time_utc) - epoch(last_reported)) / 60 AS report_age_min,
       sin(2 * pi() * (60 * hour(wall) + minute(wall)) / 1440) AS tod_sin,
       cos(2 * pi() * (60 * hour(wall) + minute(wall)) / 1440) AS tod_cos,
       sin(2 * pi() * dayofweek(wall) / 7) AS dow_sin, cos(2 * pi() * dayofweek(wall) / 7) AS dow_cos
FROM clocked LEFT JOIN standard_station_info USING (station_id)
WINDOW w AS (PARTITION BY station_id ORDER BY prediction_time_utc)
