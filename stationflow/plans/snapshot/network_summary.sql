WITH active AS (
    SELECT *, num_bikes_available::BIGINT + num_docks_available AS slots,
           CASE WHEN slots > 0 THEN num_bikes_available / slots END AS share
    FROM valid_polls
    WHERE is_installed AND is_renting AND is_returning
)
SELECT fetched_at, count(*) AS stations_reporting, count(is_installed) AS active_stations,
       coalesce(sum(num_bikes_available), 0)::BIGINT AS bikes_available,
       coalesce(sum(num_ebikes_available), 0)::BIGINT AS ebikes_available,
       coalesce(sum(num_docks_available), 0)::BIGINT AS docks_available,
       coalesce(sum(num_bikes_disabled), 0)::BIGINT AS disabled_bikes,
       coalesce(sum(num_docks_disabled), 0)::BIGINT AS disabled_docks,
       count(*) FILTER (num_bikes_available = 0) AS no_bikes, count(*) FILTER (num_docks_available = 0) AS no_docks,
       count(*) FILTER (share <= 0.1) AS near_empty, count(*) FILTER (share >= 0.9) AS near_full,
       CASE WHEN bikes_available > 0 THEN ebikes_available / bikes_available END AS ebike_share,
       median(share) AS median_bike_share
FROM (SELECT station_id, fetched_at FROM valid_polls) LEFT JOIN active USING (station_id, fetched_at)
GROUP BY fetched_at
