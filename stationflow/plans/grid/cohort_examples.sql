SELECT station_id, prediction_time_utc, s.snapshot_ts, s.state_age_min, f.* EXCLUDE (station_id, prediction_time_utc),
       empty_label, full_label, label_snapshot_ts, horizon_offset_min, eligible, exclusion_reason, selection_stratum
FROM grid_states AS s
JOIN grid_features AS f USING (station_id, prediction_time_utc)
JOIN grid_labels USING (station_id, prediction_time_utc)
JOIN cohort_selection USING (station_id)
