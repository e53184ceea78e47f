WITH entries(list_name, station_id, measure) AS (
    SELECT 'near_empty', station_id, available_slots FROM latest_snapshot WHERE is_active AND bike_share <= 0.1
    UNION ALL SELECT 'near_full', station_id, available_slots FROM latest_snapshot WHERE is_active AND bike_share >= 0.9
    UNION ALL SELECT 'capacity_gap', station_id, abs(capacity_gap) FROM latest_snapshot
    WHERE is_active AND capacity_gap <> 0
    UNION ALL SELECT 'bike_change', station_id, abs(bike_change) FROM snapshot_changes WHERE bike_change IS NOT NULL
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY measure DESC, station_id))::INT AS list_rank,
       station_id, station_name, measure
FROM entries LEFT JOIN latest_snapshot USING (station_id)
QUALIFY list_rank <= 10
