-- The split examples with their labels and the local hour and weekend by which priors are kept.
SELECT *, hour(timezone('America/New_York', prediction_time_utc))::INT AS hour_local,
       (isodow(timezone('America/New_York', prediction_time_utc)) >= 6)::INT AS is_weekend
FROM chronological_split JOIN grid_labels USING (station_id, prediction_time_utc)
