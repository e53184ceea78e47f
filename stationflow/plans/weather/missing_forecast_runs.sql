WITH expected AS (
    SELECT DISTINCT location_id, unnest(range(TIMESTAMP '2025-09-22', TIMESTAMP '2025-11-07', INTERVAL 6 HOUR)) AS run
    FROM weather_cells
), archived AS (
    SELECT split_part(file_path, '/', 3) AS folder,
           regexp_replace(split_part(file_path, '/', -1), '\.gz$', '') AS file_name
    FROM archive_files
    WHERE file_path LIKE 'weather/forecast/%/%'
)
SELECT location_id, timezone('UTC', run) AS run_at_utc
FROM expected ANTI JOIN archived ON folder = location_id AND file_name = strftime(run, 'hrrr_%Y%m%dT%H%M%SZ.json')
