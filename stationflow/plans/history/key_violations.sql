WITH keys AS (
    SELECT 'bronze_status' AS table_name, station_id, fetched_at FROM bronze_status
    UNION ALL
    SELECT 'bronze_info', station_id, fetched_at FROM bronze_info
)
SELECT *, if(station_id IS NULL OR fetched_at IS NULL, 'missing_key', 'repeated_key') AS problem, count(*) AS row_count,
       coalesce(fetched_at >= TIMESTAMPTZ '2025-11-06 22:00:00+00', false) AS is_recent
FROM keys
GROUP BY ALL
HAVING problem = 'missing_key' OR row_count > 1
