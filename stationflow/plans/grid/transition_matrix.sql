WITH moves AS (
    SELECT CASE WHEN is_empty_now = 1 THEN 'empty' WHEN is_full_now = 1 THEN 'full' ELSE 'neither' END AS state_now,
           CASE WHEN empty_label = 1 THEN 'empty' WHEN full_label = 1 THEN 'full' ELSE 'neither' END AS later
    FROM grid_labels
    WHERE eligible = 1
)
SELECT state_now,
       count(*) FILTER (later = 'empty') AS to_empty, count(*) FILTER (later = 'neither') AS to_neither,
       count(*) FILTER (later = 'full') AS to_full, avg((later = 'empty')::INT) AS share_empty,
       avg((later = 'neither')::INT) AS share_neither, avg((later = 'full')::INT) AS share_full
FROM (VALUES ('empty'), ('neither'), ('full')) AS states(state_now) LEFT JOIN moves USING (state_now)
GROUP BY ALL
