WITH spans AS (
    SELECT station_id, ceil(epoch(min(snapshot_ts)) / 900)::BIGINT AS first_step,
           floor(epoch(max(snapshot_ts)) / 900)::BIGINT AS last_step
    FROM standard_status
    GROUP BY ALL
), points AS (
    SELECT station_id, to_timestamp(900 * unnest(generate_series(first_step, last_step))) AS prediction_time_utc
    FROM spans
), fresh AS (
    SELECT prediction_time_utc, s.*, (epoch(prediction_time_utc) - epoch(snapshot_ts)) / 60 AS state_age_min
    FROM points AS p ASOF JOIN standard_status AS s
        ON p.station_id = s.station_id AND prediction_time_utc >= snapshot_ts
    WHERE state_age_min < 10
)
SELECT * FROM points LEFT JOIN fresh USING (station_id, prediction_time_utc)
