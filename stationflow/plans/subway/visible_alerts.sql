-- Every publication with each origin of the study that lies strictly within three hours after it.
SELECT subway_alerts.*, hour_utc AS forecast_origin_utc
FROM subway_alerts JOIN study_hours ON published_at < hour_utc AND hour_utc < published_at + INTERVAL 3 HOUR
