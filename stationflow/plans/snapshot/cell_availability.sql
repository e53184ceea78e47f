SELECT coalesce(l.location_id, 'unmapped') AS location_id, count(*) AS stations,
       count(*) FILTER (is_active) AS active_stations,
       coalesce(sum(num_bikes_available) FILTER (is_active), 0)::BIGINT AS bikes_available,
       coalesce(sum(num_docks_available) FILTER (is_active), 0)::BIGINT AS docks_available,
       CASE WHEN bikes_available + docks_available > 0
           THEN bikes_available / (bikes_available + docks_available) END AS bike_share
FROM latest_snapshot LEFT JOIN weather_cell_lookup AS l USING (station_id, lat, lon)
GROUP BY 1
