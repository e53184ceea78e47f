SELECT coalesce(exclusion_reason, 'eligible') AS reason, count(*) AS grid_rows, count(DISTINCT station_id) AS stations,
       count(*) / (SELECT count(*) FROM grid_labels) AS share,
       min(prediction_time_utc) AS first_time, max(prediction_time_utc) AS last_time,
       avg(empty_label) FILTER (eligible = 1) AS empty_rate, avg(full_label) FILTER (eligible = 1) AS full_rate
FROM grid_labels
GROUP BY reason
