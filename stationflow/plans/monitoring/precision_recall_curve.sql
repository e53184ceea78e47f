WITH subsets AS (
    SELECT outcome, 'all' AS subset, probability, observed FROM grid_outcomes
    UNION ALL
    SELECT outcome, 'onset', probability, observed FROM grid_outcomes WHERE state_now = 0
)
SELECT DISTINCT outcome, subset, probability AS threshold,
       (sum(observed) OVER above)::BIGINT AS true_positives, (sum(1 - observed) OVER above)::BIGINT AS false_positives,
       avg(observed) OVER above AS "precision",
       true_positives / nullif(sum(observed) OVER (PARTITION BY outcome, subset), 0) AS recall
FROM subsets
WINDOW above AS (PARTITION BY outcome, subset ORDER BY probability DESC)
