WITH batch AS (
    SELECT DISTINCT station_id, prediction_time,
           nullif(p_empty, 'NaN'::DOUBLE) AS p_empty, nullif(p_full, 'NaN'::DOUBLE) AS p_full,
           if(NOT isnan(threshold_empty), threshold_empty, 0.5) AS limit_empty,
           if(NOT isnan(threshold_full), threshold_full, 0.5) AS limit_full
    FROM prediction_log
    WHERE horizon_minutes = 15
    QUALIFY prediction_time = max(prediction_time) OVER ()
)
SELECT station_id, station_name, capacity, lat, lon, p_empty, p_full, greatest(p_empty, p_full) AS max_risk,
       CASE WHEN p_empty >= limit_empty THEN 'likely_empty' WHEN p_full >= limit_full
           THEN 'likely_full' ELSE 'ok' END AS risk,
       (row_number() OVER (ORDER BY max_risk DESC NULLS LAST, station_id))::INT AS risk_rank, risk_rank <= 20 AS is_top,
       strftime(timezone('America/New_York', prediction_time), '%Y-%m-%d %H:%M') AS predicted_at_local,
       strftime(timezone('America/New_York', prediction_time + INTERVAL 15 MINUTE), '%Y-%m-%d %H:%M') AS for_time_local
FROM batch LEFT JOIN (SELECT * FROM station_versions WHERE next_info_at IS NULL) USING (station_id)
