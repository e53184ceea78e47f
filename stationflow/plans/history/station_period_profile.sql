SELECT station_id, lat, lon, hour // 6 AS period, count(bike_stockout) AS bike_polls,
       count(dock_stockout) AS dock_polls,
       100 * avg(bike_stockout::INT) AS bike_percent, 100 * avg(dock_stockout::INT) AS dock_percent,
       avg(least(bike_available_fraction, 1)) FILTER (bike_available_fraction IS NOT NULL) AS mean_fullness
FROM gold_predictors
WHERE lat IS NOT NULL
GROUP BY ALL
