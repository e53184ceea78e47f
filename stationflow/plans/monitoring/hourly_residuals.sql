SELECT outcome, hour(timezone('America/New_York', fetched_at))::INT AS hour, count(*) AS polls,
       avg(observed) AS observed_rate, avg(p) AS predicted_rate, avg(observed - p) AS mean_residual,
       avg(loss) AS mean_log_loss, sum(loss) AS total_log_loss
FROM outcome_losses
WHERE is_onset
GROUP BY ALL
