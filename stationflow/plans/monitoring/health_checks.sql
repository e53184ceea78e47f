WITH newest AS (
    SELECT * FROM live_status_merge WHERE snapshot_ts <= TIMESTAMPTZ '2025-11-07 00:00:00+00'
    QUALIFY snapshot_ts = max(snapshot_ts) OVER ()
), tiles AS (
    SELECT *, collector_runs_failed_24h / nullif(collector_runs_ok_24h + collector_runs_failed_24h, 0) AS fail_rate
    FROM health_dashboard
), drift AS (
    SELECT outcome, avg((probability - observed) ^ 2) AS brier, abs(avg(probability) - avg(observed)) AS gap
    FROM grid_outcomes
    WHERE prediction_time BETWEEN TIMESTAMPTZ '2025-11-06 00:00:00+00' AND TIMESTAMPTZ '2025-11-07 00:00:00+00'
    GROUP BY ALL
), checks(check_name, value, ok, fatal) AS (
    SELECT 'snapshot_age_min', snapshot_age_min, snapshot_age_min <= 25, true FROM tiles
    UNION ALL SELECT 'stations_in_latest_snapshot', count(*), count(*) >= 1000, true FROM newest
    UNION ALL SELECT 'collector_fail_rate_24h', fail_rate, fail_rate <= 0.1, true FROM tiles
    UNION ALL SELECT 'prediction_age_min', prediction_age_min, prediction_age_min <= 30, true FROM tiles
    UNION ALL SELECT 'live_brier_' || outcome || '_24h', brier, true, false FROM drift
    UNION ALL SELECT 'live_' || outcome || '_rate_gap_24h', gap, gap < 0.05, false FROM drift
)
SELECT check_name, value, coalesce(ok, false) AS ok, fatal FROM checks
