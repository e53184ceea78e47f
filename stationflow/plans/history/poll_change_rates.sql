WITH framed AS (
    SELECT *, lag(p) OVER by_time AS previous, first(p) OVER history AS earliest,
           list(gap_minutes) OVER history AS gaps,
           bool_and(bike_stockout IS NOT NULL) OVER history AS bikes_known,
           bool_and(dock_stockout IS NOT NULL) OVER history AS docks_known
    FROM poll_states AS p
    WINDOW by_time AS (PARTITION BY station_id ORDER BY us),
           history AS (PARTITION BY station_id ORDER BY us RANGE BETWEEN 1800000000 PRECEDING AND CURRENT ROW)
), judged AS (
    SELECT *, (us - earliest.us) / 6e7 AS span,
           span >= 20 AND list_min(gaps[2:]) >= 1e-6 AND list_max(gaps[2:]) <= 10 AS has_history
    FROM framed
)
SELECT station_id, fetched_at, num_bikes_available, num_docks_available, bike_stockout, dock_stockout, gap_minutes,
       CASE WHEN gap_minutes <= 10 AND bike_stockout IS NOT NULL AND previous.bike_stockout IS NOT NULL
            THEN (num_bikes_available - previous.num_bikes_available) / gap_minutes END AS bike_change_per_minute,
       CASE WHEN gap_minutes <= 10 AND dock_stockout IS NOT NULL AND previous.dock_stockout IS NOT NULL
            THEN (num_docks_available - previous.num_docks_available) / gap_minutes END AS dock_change_per_minute,
       CASE WHEN has_history AND bikes_known
            THEN (num_bikes_available - earliest.num_bikes_available) / span END AS bike_change_30min_per_minute,
       CASE WHEN has_history AND docks_known
            THEN (num_docks_available - earliest.num_docks_available) / span END AS dock_change_30min_per_minute
FROM judged
