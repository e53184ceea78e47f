SELECT station_id, feed_updated_at AS snapshot_ts, station_reported_at AS last_reported,
       num_bikes_available, num_ebikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
       is_installed::INT AS is_installed, is_renting::INT AS is_renting, is_returning::INT AS is_returning
FROM silver_status
WHERE NOT (_has_parse_error OR _required_value_missing OR _has_negative_count OR _ebikes_exceed_total)
QUALIFY row_number() OVER (
    PARTITION BY station_id, feed_updated_at
    ORDER BY fetched_at, station_reported_at NULLS FIRST, num_bikes_available, num_ebikes_available, num_bikes_disabled,
             num_docks_available, num_docks_disabled, is_installed, is_renting, is_returning
) = 1
