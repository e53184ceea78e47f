WITH matched AS (
    SELECT outcome, station_id, prediction_time, fetched_at, model_version,
           if(outcome = 'bike', p_empty, p_full) AS probability, target::INT AS observed
    FROM (SELECT DISTINCT * FROM prediction_log WHERE horizon_minutes = 30)
    JOIN onset_examples USING (station_id, fetched_at)
)
SELECT * FROM matched WHERE observed IS NOT NULL AND NOT isnan(probability)
