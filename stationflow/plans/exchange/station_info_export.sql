-- Merging an object into an empty one drops its null fields.
SELECT station_id, fetched_at, name, capacity, lat, lon, to_json(rental_methods)::VARCHAR AS rental_methods,
       to_json([json_merge_patch('{}', to_json(s)) FOR s IN eightd_station_services])::VARCHAR
           AS eightd_station_services,
       json_merge_patch('{}', to_json(rental_uris))::VARCHAR AS rental_uris
FROM typed_info
