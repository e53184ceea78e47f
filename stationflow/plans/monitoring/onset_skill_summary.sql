-- The area under the ROC curve is taken from rank sums, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY outcome ORDER BY probability)
              + (count(*) OVER (PARTITION BY outcome, probability) - 1) / 2 AS mean_rank
    FROM outcome_losses
    WHERE is_onset
)
SELECT outcome, count(*) AS predictions, avg(observed) AS event_rate, avg(probability) AS mean_prediction,
       avg(loss) AS log_loss,
       CASE WHEN event_rate > 0 AND event_rate < 1
            THEN -(event_rate * ln(event_rate) + (1 - event_rate) * ln(1 - event_rate)) END AS baseline_log_loss,
       1 - log_loss / baseline_log_loss AS skill,
       (avg(mean_rank) FILTER (observed = 1) - (sum(observed) + 1) / 2) / nullif(sum(1 - observed), 0) AS roc_auc
FROM ranked
GROUP BY outcome
