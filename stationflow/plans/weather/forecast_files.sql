-- The archived forecast files, with their hourly arrays as lists.
SELECT file_path AS source_file, doc, from_json(json_extract(doc, '$.payload.hourly'), '{
           "time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "relative_humidity_2m": ["DOUBLE"],
           "precipitation": ["DOUBLE"],
           "snowfall": ["DOUBLE"], "snow_depth": ["DOUBLE"], "wind_speed_10m": ["DOUBLE"], "cloud_cover": ["DOUBLE"]
       }') AS h
FROM weather_documents
WHERE regexp_full_match(file_path, 'weather/forecast/(.*/)?hrrr_[^/]*\.json[^/]*')
