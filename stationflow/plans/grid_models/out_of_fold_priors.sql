WITH train AS (
    SELECT *, floor((epoch(prediction_time_utc) - min(epoch(prediction_time_utc)) OVER ()) / (168 * 3600))::INT AS fold
    FROM split_labels
    WHERE split = 'train'
), elsewhere AS (
    SELECT held.fold, train.* EXCLUDE (fold) FROM (SELECT DISTINCT fold FROM train) AS held
    JOIN train ON held.fold <> train.fold
), rates AS (
    SELECT fold, avg(empty_label) AS g_empty, avg(full_label) AS g_full FROM elsewhere GROUP BY ALL
), habits AS (
    SELECT fold, station_id, hour_local, is_weekend, count(*) AS n, sum(empty_label) AS s_empty,
           sum(full_label) AS s_full
    FROM elsewhere
    GROUP BY ALL
)
SELECT station_id, prediction_time_utc, fold,
       (coalesce(s_empty, 0) + 20 * g_empty) / (coalesce(n, 0) + 20) AS prior_empty,
       (coalesce(s_full, 0) + 20 * g_full) / (coalesce(n, 0) + 20) AS prior_full
FROM train LEFT JOIN rates USING (fold) LEFT JOIN habits USING (fold, station_id, hour_local, is_weekend)
