WITH shortages AS (
    SELECT 'empty' AS outcome, station_id, prediction_time_utc AS t FROM grid_labels
    WHERE eligible = 1 AND is_empty_now = 1
    UNION ALL
    SELECT 'full', station_id, prediction_time_utc FROM grid_labels WHERE eligible = 1 AND is_full_now = 1
), marked AS (
    SELECT *, epoch(t) - epoch(lag(t) OVER (PARTITION BY outcome, station_id ORDER BY t)) IS DISTINCT FROM 900 AS opens
    FROM shortages
), started AS (
    SELECT *, max(t) FILTER (opens) OVER (PARTITION BY outcome, station_id ORDER BY t) AS start_time FROM marked
)
SELECT outcome, station_id, start_time, max(t) AS last_time, count(*) AS steps, 15 * count(*) AS minutes
FROM started
GROUP BY ALL
