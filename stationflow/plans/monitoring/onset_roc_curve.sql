SELECT DISTINCT outcome, probability AS threshold,
       (sum(observed) OVER above)::BIGINT AS true_positives, (sum(1 - observed) OVER above)::BIGINT AS false_positives,
       true_positives / nullif(sum(observed) OVER (PARTITION BY outcome), 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - observed) OVER (PARTITION BY outcome), 0) AS false_positive_rate
FROM onset_outcomes
WINDOW above AS (PARTITION BY outcome ORDER BY probability DESC)
