WITH subsets AS (
    SELECT outcome, 'onset' AS subset, observed, probability, threshold FROM grid_outcomes WHERE state_now = 0
    UNION ALL
    SELECT outcome, 'recovery', 1 - observed, 1 - probability, 1 - threshold FROM grid_outcomes WHERE state_now = 1
), cut AS (
    SELECT *, avg(observed) OVER (PARTITION BY outcome, subset ORDER BY probability DESC) AS precision_here FROM subsets
)
SELECT outcome, subset, count(*) AS predictions, sum(observed)::BIGINT AS events, avg(observed) AS event_rate,
       avg(observed) FILTER (probability >= threshold) AS "precision",
       avg((probability >= threshold)::INT) FILTER (observed = 1) AS recall, avg((probability - observed) ^ 2) AS brier,
       CASE WHEN min(observed) = 0 THEN avg(precision_here) FILTER (observed = 1) END AS average_precision
FROM cut
GROUP BY ALL
