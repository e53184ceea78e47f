WITH train AS (SELECT * FROM split_labels WHERE split = 'train')
SELECT station_id, prediction_time_utc, split, empty_label, full_label,
       is_empty_now::DOUBLE AS p_persistence_empty, is_full_now::DOUBLE AS p_persistence_full,
       coalesce((SELECT avg(t.empty_label) FROM train AS t WHERE t.is_empty_now = s.is_empty_now), is_empty_now)
           AS p_calibrated_empty,
       coalesce((SELECT avg(t.full_label) FROM train AS t WHERE t.is_full_now = s.is_full_now), is_full_now)
           AS p_calibrated_full,
       coalesce(prior_empty, (SELECT avg(t.empty_label) FROM train AS t), 0) AS p_prior_empty,
       coalesce(prior_full, (SELECT avg(t.full_label) FROM train AS t), 0) AS p_prior_full
FROM split_labels AS s LEFT JOIN station_hour_priors USING (station_id, hour_local, is_weekend)
WHERE split IN ('val', 'test')
