SELECT count(*) AS cells, coalesce(sum(stations), 0)::BIGINT AS mapped_stations,
       (SELECT count(*) FROM latest_snapshot) - coalesce(sum(stations), 0)::BIGINT AS unmapped_stations,
       median(stations) AS median_stations_per_cell, min(bike_share) AS min_cell_bike_share,
       avg(bike_share) AS mean_cell_bike_share, max(bike_share) AS max_cell_bike_share
FROM cell_availability
WHERE location_id <> 'unmapped'
