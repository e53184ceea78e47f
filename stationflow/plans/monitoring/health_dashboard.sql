WITH clock AS (SELECT TIMESTAMPTZ '2025-11-07 00:00:00+00' AS now_at),
runs AS (SELECT status FROM status_runs, clock WHERE run_at BETWEEN now_at - INTERVAL 24 HOUR AND now_at)
SELECT (epoch_us(now_at) - (SELECT epoch_us(max(snapshot_ts)) FROM live_status_merge WHERE snapshot_ts <= now_at)) / 6e7
           AS snapshot_age_min,
       (epoch_us(now_at) - (SELECT epoch_us(max(scored_at)) FROM prediction_log
                            WHERE horizon_minutes = 15 AND scored_at <= now_at)) / 6e7 AS prediction_age_min,
       (SELECT count(*) FROM runs WHERE status = 'OK') AS collector_runs_ok_24h,
       (SELECT count(*) FROM runs WHERE status = 'FAILED') AS collector_runs_failed_24h
FROM clock
