SELECT (row_number() OVER (ORDER BY excess DESC, station_id, fetched_at))::INT AS excess_rank,
       station_id, station_name, fetched_at, capacity, reported_total, excess
FROM poll_inventory
WHERE excess > 0
QUALIFY excess_rank <= 10
