SELECT station_id, count(*) AS grid_points, sum(eligible)::BIGINT AS eligible_points,
       sum(eligible) / count(*) AS coverage,
       avg(empty_label) FILTER (eligible = 1) AS empty_rate, avg(full_label) FILTER (eligible = 1) AS full_rate,
       avg(state_age_min) AS mean_state_age_min
FROM grid_labels JOIN grid_states USING (station_id, prediction_time_utc)
GROUP BY ALL
