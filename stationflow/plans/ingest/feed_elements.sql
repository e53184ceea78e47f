-- One row per station of a feed file, or one with index -1; "plain" maps its primitive fields to their text.
WITH elements AS (
    SELECT * EXCLUDE (doc, stations), unnest(range(len(stations)))::INT AS station_index, unnest(stations) AS element
    FROM feed_files
    UNION ALL
    SELECT * EXCLUDE (doc, stations), -1, NULL FROM feed_files WHERE len(stations) = 0
)
SELECT *,
       map_from_entries([
           {'key': k, 'value': json_extract_string(element, k)}
           FOR k IN json_keys(element) IF json_type(json_extract(element, k)) NOT IN ('OBJECT', 'ARRAY')
       ]) AS plain
FROM elements
