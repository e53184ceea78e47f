-- Every poll once per outcome, labelled or not.
SELECT 'bike' AS outcome, station_id, fetched_at, bike_target AS target, label_end_microseconds FROM gold_onset_targets
UNION ALL
SELECT 'dock', station_id, fetched_at, dock_target, label_end_microseconds FROM gold_onset_targets
