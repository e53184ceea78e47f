WITH symbols AS (
    SELECT station_id, unnest([if(r = 'S', shuttle_route, r) FOR r IN daytime_routes]) AS symbol
    FROM subway_station_links JOIN subway_stops USING (station_complex_id)
)
SELECT DISTINCT station_id, coalesce(meaning, symbol) AS route_id
FROM symbols LEFT JOIN route_aliases USING (symbol)
WHERE symbol IS NOT NULL
