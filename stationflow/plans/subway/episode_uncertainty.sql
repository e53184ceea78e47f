WITH doubtful AS (
    SELECT kind, hour_utc, unnest(disrupted_routes) AS symbol
    FROM subway_intervals JOIN study_hours ON start_at < hour_utc + INTERVAL 1 HOUR AND end_at > hour_utc
    WHERE start_at < end_at
      AND (kind = 'episode' AND measure_status <> 'measured' OR kind = 'alert_state' AND end_observed = false)
)
SELECT station_id, hour_utc, bool_or(kind = 'episode') AS unmeasured_episode,
       bool_or(kind = 'alert_state') AS censored_alert_state
FROM doubtful LEFT JOIN route_aliases USING (symbol) JOIN station_routes ON route_id = coalesce(meaning, symbol)
GROUP BY ALL
