-- Every valid poll's stockout states, its time in microseconds, and its gap to the previous poll.
SELECT station_id, fetched_at, num_bikes_available, num_docks_available,
       CASE WHEN is_installed AND is_renting AND num_bikes_available >= 0
           THEN num_bikes_available = 0 END AS bike_stockout,
       CASE WHEN is_installed AND is_returning AND num_docks_available >= 0
           THEN num_docks_available = 0 END AS dock_stockout,
       epoch_us(fetched_at) AS us,
       (us - lag(us) OVER (PARTITION BY station_id ORDER BY fetched_at)) / 6e7 AS gap_minutes
FROM valid_polls
