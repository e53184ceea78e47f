WITH named AS (
    SELECT *, try_strptime(regexp_extract(source_file, 'hrrr_([^/.]*)\.json[^/]*$', 1), '%Y%m%dT%H%M%SZ') AS run,
           split_part(source_file, '/', 3) AS folder,
           [h.temperature_2m, h.relative_humidity_2m, h.snow_depth, h.wind_speed_10m, h.cloud_cover] AS levels
    FROM forecast_files
)
SELECT source_file, doc IS NOT NULL AS is_readable,
       coalesce(folder = (doc ->> 'location_id') AND folder = printf('hrrr_%.6f_%.6f',
           try_cast(doc ->> '$.payload.latitude' AS DOUBLE), try_cast(doc ->> '$.payload.longitude' AS DOUBLE)), false)
               AS location_matches,
       coalesce(try_cast(doc ->> 'forecast_initialized_at' AS TIMESTAMPTZ) = timezone('UTC', run), false)
           AS run_matches,
       coalesce(h.time = [strftime(run + to_hours(i), '%Y-%m-%dT%H:%M') FOR i IN range(49)], false) AS times_match,
       coalesce(len(h.time), 0)::INT AS hours,
       len([1 FOR v IN levels || [h.precipitation, h.snowfall] IF doc IS NOT NULL AND len(v) IS DISTINCT FROM 49])::INT
           AS wrong_length_variables,
       len([1 FOR v IN flatten(levels || [h.precipitation[2:], h.snowfall[2:]]) IF v IS NULL])::INT AS missing_values,
       location_matches AND run_matches AND times_match AND wrong_length_variables = 0 AND missing_values = 0 AS is_ok
FROM named
