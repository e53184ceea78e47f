SELECT outcome, station_id, lat, lon, count(*) AS polls, avg(observed) AS observed_rate, avg(p) AS predicted_rate,
       observed_rate - predicted_rate AS mean_residual, avg(loss) AS mean_log_loss, sum(loss) AS total_log_loss,
       100 * sum(loss) / sum(sum(loss)) OVER (PARTITION BY outcome) AS loss_share_percent
FROM outcome_losses JOIN gold_predictors USING (station_id, fetched_at)
WHERE is_onset AND lat IS NOT NULL
GROUP BY outcome, station_id, lat, lon
