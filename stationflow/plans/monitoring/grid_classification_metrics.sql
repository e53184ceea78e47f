WITH periods AS (
    SELECT *, 'all' AS period FROM grid_outcomes
    UNION ALL
    SELECT *, 'last_24h' FROM grid_outcomes WHERE prediction_time >= TIMESTAMPTZ '2025-11-06 00:00:00+00'
)
SELECT outcome, period, count(*) AS predictions,
       sum(predicted * observed)::BIGINT AS tp, sum(predicted * (1 - observed))::BIGINT AS fp,
       sum((1 - predicted) * observed)::BIGINT AS fn, sum((1 - predicted) * (1 - observed))::BIGINT AS tn,
       avg(observed) AS prevalence, avg((probability - observed) ^ 2) AS brier,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM periods
GROUP BY outcome, period
