WITH quarters AS (
    SELECT *, floor(epoch(bin_utc) / 900) AS quarter, to_timestamp(3600 * floor(epoch(bin_utc) / 3600)) AS hour_utc
    FROM exposure_bins JOIN subway_station_links USING (station_complex_id)
    WHERE kind IN ('attributed', 'background')
)
SELECT station_id, hour_utc,
       15 * count(DISTINCT quarter) FILTER (kind = 'attributed' AND lost) AS lost_minutes,
       15 * count(DISTINCT quarter) FILTER (kind = 'attributed' AND partial_lost) AS partial_lost_minutes,
       15 * count(DISTINCT quarter) FILTER (kind = 'attributed' AND access_lost) AS access_lost_minutes,
       15 * count(DISTINCT quarter) FILTER (kind = 'attributed' AND diverted) AS diverted_minutes,
       15 * count(DISTINCT quarter) FILTER (kind = 'background') AS background_loss_minutes
FROM quarters JOIN study_hours USING (hour_utc)
GROUP BY ALL
