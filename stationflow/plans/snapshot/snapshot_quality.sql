WITH stations AS (
    SELECT s.*, [p.is_installed, p.is_renting, p.is_returning] AS flags,
           [s.num_bikes_available, s.num_bikes_disabled, s.num_docks_available, s.num_docks_disabled] AS counts
    FROM latest_snapshot AS s JOIN valid_polls AS p USING (station_id, fetched_at)
)
SELECT if(is_active, 'active', 'inactive') AS service_state, count(*) AS stations,
       count(*) FILTER (NOT has_info) AS without_info,
       count(*) FILTER (station_name IS NULL OR lat IS NULL OR lon IS NULL OR capacity IS NULL
                        OR list_count(flags) < 3 OR list_count(counts) < 4) AS missing_required,
       count(*) FILTER (list_min(counts) < 0) AS negative_inventory,
       count(report_age_min) AS valid_reports, count(*) - count(report_age_min) AS invalid_reports,
       count(*) FILTER (report_age_min > 10) AS over_10_min, count(*) FILTER (report_age_min > 60) AS over_60_min,
       count(*) FILTER (capacity_gap <> 0) AS capacity_differs,
       count(*) FILTER (abs(capacity_gap) > 2) AS capacity_differs_over_2,
       quantile_cont(report_age_min, 0.5) AS median_age_min, quantile_cont(report_age_min, 0.95) AS p95_age_min,
       max(report_age_min) AS max_age_min
FROM stations
GROUP BY ALL
