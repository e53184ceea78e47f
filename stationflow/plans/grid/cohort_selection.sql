WITH candidates AS (
    SELECT *, empty_rate + full_rate AS event_rate,
           row_number() OVER (ORDER BY round(event_rate * eligible_points) / eligible_points DESC, station_id) <= 50
               AS is_busy
    FROM station_quality
    WHERE coverage >= 0.9 AND station_id IN (SELECT station_id FROM live_status_merge)
)
SELECT station_id, if(is_busy, 'high_event_rate', 'seeded_random') AS selection_stratum,
       coverage, empty_rate, full_rate, event_rate
FROM candidates
QUALIFY row_number() OVER (PARTITION BY is_busy ORDER BY md5(station_id || ':622')) <= 50
