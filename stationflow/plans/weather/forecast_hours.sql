WITH runs AS (
    SELECT source_file, h, doc ->> 'location_id' AS location_id, doc ->> 'model' AS model,
           try_cast(doc ->> 'forecast_initialized_at' AS TIMESTAMPTZ) AS run_at_utc,
           try_cast(doc ->> 'fetched_at' AS TIMESTAMPTZ) AS retrieved_at_utc
    FROM forecast_files
), positions AS (
    SELECT *, generate_subscripts(h.time, 1) AS i FROM runs
)
SELECT source_file, (i - 1)::INT AS hour_index, location_id, model, run_at_utc, retrieved_at_utc,
       timezone('UTC', try_cast(h.time[i] AS TIMESTAMP)) AS valid_at_utc,
       h.temperature_2m[i] AS temperature_2m, h.relative_humidity_2m[i] AS relative_humidity_2m,
       h.precipitation[i] AS precipitation, h.snowfall[i] AS snowfall, h.snow_depth[i] AS snow_depth,
       h.wind_speed_10m[i] AS wind_speed_10m, h.cloud_cover[i] AS cloud_cover
FROM positions
