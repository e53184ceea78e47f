WITH listing AS (SELECT * FROM station_versions QUALIFY info_at = max(info_at) OVER ()),
newest AS (
    SELECT *, (epoch_us(fetched_at) - epoch_us(station_reported_at)) / 6e7 AS age
    FROM valid_polls
    QUALIFY fetched_at = max(fetched_at) OVER ()
)
SELECT station_id, fetched_at, info_at IS NOT NULL AS has_info, station_name, capacity, lat, lon,
       num_bikes_available, num_ebikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
       coalesce(is_installed AND is_renting AND is_returning, false) AS is_active,
       CASE WHEN station_reported_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND age >= -5
           THEN age END AS report_age_min,
       num_bikes_available::BIGINT + num_bikes_disabled + num_docks_available + num_docks_disabled - capacity
           AS capacity_gap,
       num_bikes_available::BIGINT + num_docks_available AS available_slots,
       CASE WHEN available_slots > 0 THEN num_bikes_available / available_slots END AS bike_share
FROM newest LEFT JOIN listing USING (station_id)
