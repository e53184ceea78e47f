WITH moves AS (
    SELECT bike_change, greatest(floor(round(quantile_cont(abs(bike_change), 0.99) OVER (), 6)), 1)::BIGINT AS reach
    FROM snapshot_changes
    WHERE bike_change <> 0
), entries(chart, bucket, stations) AS (
    SELECT 'band', unnest(range(6)), 0
    UNION ALL SELECT 'bike_share', unnest(range(20)), 0
    UNION ALL SELECT DISTINCT 'bike_change', unnest(generate_series(-reach, reach)), 0 FROM moves
    UNION ALL SELECT 'bike_change', least(greatest(bike_change, -reach), reach), 1 FROM moves
    UNION ALL
    SELECT 'band', coalesce((bike_share > 0)::INT + (bike_share > 0.1)::INT + (bike_share >= 0.9)::INT
               + (bike_share >= 1)::INT, 5), 1
    FROM latest_snapshot WHERE is_active
    UNION ALL
    SELECT 'bike_share', least(greatest(20 * num_bikes_available::BIGINT // available_slots, 0), 19), 1
    FROM latest_snapshot WHERE is_active AND bike_share IS NOT NULL
)
SELECT chart, bucket::INT AS bucket, sum(stations)::BIGINT AS stations FROM entries GROUP BY ALL
