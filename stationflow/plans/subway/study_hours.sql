-- The whole hours of the study, with their reading on the local clock.
SELECT timezone('UTC', h) AS hour_utc, timezone('America/New_York', hour_utc) AS wall, wall::DATE AS day_ny
FROM range(TIMESTAMP '2025-09-22 04:00:00', TIMESTAMP '2025-11-06 05:00:00', INTERVAL 1 HOUR) AS hours(h)
