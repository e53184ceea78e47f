SELECT min(fetched_at) AS first_poll, max(fetched_at) AS last_poll, count(*) AS polls,
       count(DISTINCT station_id) AS stations, count(*) - count(info_at) AS polls_without_info,
       count(bike_stockout) AS known_bike_polls, count(dock_stockout) AS known_dock_polls,
       avg(bike_stockout::INT) AS bike_stockout_share, avg(dock_stockout::INT) AS dock_stockout_share,
       count(excess) AS comparable_polls, 100 * avg((excess > 0)::INT) AS percent_over_capacity,
       max(excess) AS largest_excess
FROM poll_inventory
