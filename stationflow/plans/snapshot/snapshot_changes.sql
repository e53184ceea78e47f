WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY fetched_at DESC) AS recency FROM valid_polls),
times AS (SELECT max(fetched_at) FILTER (recency = 2) AS previous_at, max(fetched_at) AS current_at FROM numbered)
SELECT station_id,
       CASE WHEN p.recency IS NULL THEN 'added' WHEN c.recency IS NULL THEN 'removed' ELSE 'both' END AS presence,
       previous_at, current_at, (epoch_us(current_at) - epoch_us(previous_at)) / 6e7 AS elapsed_minutes,
       p.num_bikes_available AS bikes_previous, c.num_bikes_available AS bikes_current,
       c.num_bikes_available::BIGINT - p.num_bikes_available AS bike_change,
       c.num_docks_available::BIGINT - p.num_docks_available AS dock_change
FROM (SELECT * FROM numbered WHERE recency = 1) AS c
FULL JOIN (SELECT * FROM numbered WHERE recency = 2) AS p USING (station_id)
JOIN times ON previous_at IS NOT NULL
