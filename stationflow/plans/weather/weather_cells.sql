-- The listed forecast cells that have an id.
WITH entries AS (
    SELECT unnest(json_extract(doc, '$.locations[*]')) AS entry
    FROM weather_documents
    WHERE regexp_full_match(file_path, 'weather/reference/[^/]*/locations\.json')
)
SELECT entry ->> 'location_id' AS location_id,
       try_cast(entry ->> 'latitude' AS DOUBLE) AS latitude, try_cast(entry ->> 'longitude' AS DOUBLE) AS longitude
FROM entries
WHERE location_id IS NOT NULL
