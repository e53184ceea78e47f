SELECT station_id, legacy_id, fetched_at, feed_updated_at, station_reported_at,
       num_bikes_available, num_ebikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
       num_scooters_available, num_scooters_unavailable,
       is_installed, is_renting, is_returning, eightd_has_available_keys, _has_parse_error,
       reported_at IS NOT DISTINCT FROM to_timestamp(86400) AS _last_reported_placeholder,
       coalesce(trim(station_id, ' '), '') = '' OR fetched_at IS NULL OR feed_updated_at IS NULL
           OR list_count([num_bikes_available, num_ebikes_available, num_bikes_disabled,
                          num_docks_available, num_docks_disabled]) < 5
           OR list_count([is_installed, is_renting, is_returning]) < 3 AS _required_value_missing,
       coalesce(least(*COLUMNS('^num_.*')) < 0, false) AS _has_negative_count,
       coalesce(num_ebikes_available > num_bikes_available, false) AS _ebikes_exceed_total,
       _source_file
FROM typed_status
