SELECT count(*) AS station_hours, count(*) FILTER (exposure_usable) AS usable_hours,
       100 * avg(exposure_usable::INT) AS usable_percent,
       count(nullif(COLUMNS('^(alert|train|feed|unmeasured|censored)_.*'), false)) AS "\0_hours"
FROM disruption_panel
