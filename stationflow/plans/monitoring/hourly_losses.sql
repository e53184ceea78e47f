-- Losses and rates of both model families per UTC hour.
SELECT outcome, to_timestamp(3600 * floor(epoch(prediction_time) / 3600)) AS hour_utc,
       strftime(timezone('America/New_York', hour_utc), '%Y-%m-%d %H:%M') AS hour_local, count(*) AS predictions,
       avg(loss) AS log_loss, avg((probability - observed) ^ 2) AS brier,
       avg(observed) AS observed_rate, avg(probability) AS predicted_rate
FROM outcome_losses
GROUP BY ALL
