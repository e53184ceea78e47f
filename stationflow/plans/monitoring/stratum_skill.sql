WITH scored AS (
    SELECT outcome, observed, probability, unnest([coalesce(selection_stratum, 'unselected'), 'all']) AS stratum,
           if(outcome = 'empty', p_calibrated_empty, p_calibrated_full) AS persistence,
           coalesce(if(outcome = 'empty', (SELECT max(global_empty) FROM station_hour_priors),
                                          (SELECT max(global_full) FROM station_hour_priors)), 0) AS climatology
    FROM grid_outcomes AS o
    JOIN baseline_scores AS b ON o.station_id = b.station_id AND prediction_time = prediction_time_utc
        AND split = 'test'
    LEFT JOIN cohort_selection AS c ON o.station_id = c.station_id
), cut AS (
    SELECT *, avg(observed) OVER (PARTITION BY outcome, stratum ORDER BY probability DESC) AS model_precision,
           avg(observed) OVER (PARTITION BY outcome, stratum ORDER BY persistence DESC) AS persistence_precision
    FROM scored
)
SELECT outcome, stratum, count(*) AS predictions, avg(observed) AS event_rate,
       CASE WHEN event_rate < 1 THEN avg(model_precision) FILTER (observed = 1) END AS average_precision_model,
       CASE WHEN event_rate < 1 THEN avg(persistence_precision) FILTER (observed = 1) END
           AS average_precision_persistence,
       avg((probability - observed) ^ 2) AS brier_model, avg((persistence - observed) ^ 2) AS brier_persistence,
       avg((climatology - observed) ^ 2) AS brier_climatology,
       1 - brier_model / nullif(brier_persistence, 0) AS skill_vs_persistence,
       1 - brier_model / nullif(brier_climatology, 0) AS skill_vs_climatology
FROM cut
GROUP BY outcome, stratum
