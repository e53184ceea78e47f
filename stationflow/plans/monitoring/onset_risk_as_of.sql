WITH batch AS (
    SELECT DISTINCT * FROM prediction_log
    WHERE horizon_minutes = 30 AND prediction_time <= timezone('America/New_York', TIMESTAMP '2025-11-06 16:30:00')
    QUALIFY prediction_time = max(prediction_time) OVER ()
), scores AS (
    SELECT unnest(['bike', 'dock']) AS outcome, station_id, prediction_time, unnest([p_empty, p_full]) AS probability
    FROM batch
)
SELECT s.*, (row_number() OVER (PARTITION BY outcome ORDER BY probability DESC, s.station_id))::INT AS risk_rank,
       risk_rank <= 15 AS is_top, station_name, lat, lon
FROM scores AS s ASOF LEFT JOIN station_versions AS v ON s.station_id = v.station_id AND prediction_time >= info_at
WHERE NOT isnan(probability)
