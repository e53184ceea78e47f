SELECT max(elapsed_minutes) AS elapsed_minutes, count(*) FILTER (presence = 'added') AS stations_added,
       count(*) FILTER (presence = 'removed') AS stations_removed,
       count(*) FILTER (presence = 'both') AS stations_in_both, count(nullif(bike_change, 0)) AS stations_changed,
       coalesce(sum(abs(bike_change)), 0)::BIGINT AS absolute_bike_change,
       coalesce(sum(bike_change), 0)::BIGINT AS net_bike_change
FROM snapshot_changes
