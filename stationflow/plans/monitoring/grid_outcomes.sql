WITH matched AS (
    SELECT unnest(['empty', 'full']) AS outcome, p.station_id, prediction_time, model_version,
           unnest([p_empty, p_full]) AS score, unnest([threshold_empty, threshold_full]) AS stored_threshold,
           unnest([is_empty_now, is_full_now]) AS state_now, unnest([empty_label, full_label]) AS observed
    FROM (SELECT DISTINCT * FROM prediction_log WHERE horizon_minutes = 15) AS p
    JOIN grid_labels AS g ON p.station_id = g.station_id AND prediction_time = prediction_time_utc AND eligible = 1
)
SELECT outcome, station_id, prediction_time, model_version, least(greatest(score, 0), 1) AS probability,
       if(NOT isnan(stored_threshold), stored_threshold, 0.5) AS threshold,
       (probability >= threshold)::INT AS predicted,
       state_now, observed
FROM matched
WHERE NOT isnan(score)
