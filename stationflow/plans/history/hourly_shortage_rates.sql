SELECT hour(timezone('America/New_York', fetched_at))::INT AS hour,
       isodow(timezone('America/New_York', fetched_at)) >= 6 AS is_weekend, count(*) AS polls,
       count(bike_stockout) AS bike_known_polls, count(dock_stockout) AS dock_known_polls,
       count(bike_target) AS bike_labelled_polls, count(dock_target) AS dock_labelled_polls,
       avg(bike_stockout::INT) AS bike_stockout_share, avg(dock_stockout::INT) AS dock_stockout_share,
       avg(bike_target) AS bike_onset_share, avg(dock_target) AS dock_onset_share
FROM poll_states JOIN gold_onset_targets USING (station_id, fetched_at)
GROUP BY ALL
