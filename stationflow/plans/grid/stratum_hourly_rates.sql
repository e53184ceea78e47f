SELECT stratum, isodow(wall) >= 6 AS is_weekend, hour(wall)::INT AS hour_local,
       count(*) AS grid_rows, avg(is_empty_now) AS empty_rate, avg(is_full_now) AS full_rate
FROM stratified_labels
GROUP BY ALL
