WITH alert_days AS (
    SELECT * FROM (SELECT DISTINCT day_ny, alerts_covered, partial_gap FROM subway_coverage WHERE kind = 'alert_day')
    QUALIFY count(*) OVER (PARTITION BY day_ny) = 1
), train_days AS (
    SELECT * FROM (SELECT DISTINCT day_ny, status FROM subway_coverage WHERE kind = 'train_day')
    QUALIFY count(*) OVER (PARTITION BY day_ny) = 1
)
SELECT hour_utc, day_ny,
       NOT coalesce(alerts_covered, false) OR coalesce(partial_gap, false) OR EXISTS (
           SELECT 1 FROM subway_intervals
           WHERE kind = 'alert_gap' AND start_at < end_at AND start_at < hour_utc + INTERVAL 1 HOUR
               AND end_at > hour_utc
       ) AS alert_gap,
       alerts_covered IS NULL OR partial_gap IS NULL AS alert_coverage_missing,
       coalesce(status, 'missing') = 'missing' AS train_data_missing
FROM study_hours LEFT JOIN alert_days USING (day_ny) LEFT JOIN train_days USING (day_ny)
