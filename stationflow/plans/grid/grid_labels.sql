SELECT a.station_id, a.prediction_time_utc,
       (a.num_bikes_available = 0)::INT AS is_empty_now, (a.num_docks_available = 0)::INT AS is_full_now,
       (b.num_bikes_available = 0)::INT AS empty_label, (b.num_docks_available = 0)::INT AS full_label,
       b.snapshot_ts AS label_snapshot_ts,
       (epoch(b.snapshot_ts) - epoch(a.prediction_time_utc)) / 60 AS horizon_offset_min,
       CASE WHEN a.snapshot_ts IS NULL THEN 'no_fresh_snapshot_at_t'
            WHEN a.is_installed + a.is_renting + a.is_returning < 3 THEN 'station_not_operating_at_t'
            WHEN b.snapshot_ts IS NULL THEN 'no_fresh_snapshot_at_t_plus_h'
            WHEN b.is_installed + b.is_renting + b.is_returning < 3 THEN 'station_not_operating_at_t_plus_h'
       END AS exclusion_reason,
       (exclusion_reason IS NULL)::INT AS eligible
FROM grid_states AS a
LEFT JOIN grid_states AS b
    ON a.station_id = b.station_id AND epoch(b.prediction_time_utc) = epoch(a.prediction_time_utc) + 900
