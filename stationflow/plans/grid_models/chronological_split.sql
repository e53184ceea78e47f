WITH bounded AS (
    SELECT station_id, prediction_time_utc, epoch(prediction_time_utc) AS t, min(t) OVER () AS first_t,
           86400 * (floor(max(t) OVER () / 86400) - 7) AS test_t, test_t - 7 * 86400 AS val_t
    FROM grid_labels
    WHERE eligible = 1
)
SELECT station_id, prediction_time_utc,
       CASE WHEN t >= test_t THEN 'test' WHEN t >= test_t - 3600 THEN 'embargo'
            WHEN t >= val_t THEN 'val' WHEN t >= val_t - 3600 THEN 'embargo' ELSE 'train' END AS split,
       to_timestamp(val_t) AS val_start_utc, to_timestamp(test_t) AS test_start_utc
FROM bounded
WHERE first_t < val_t
