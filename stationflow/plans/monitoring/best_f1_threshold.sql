-- Average precision is the mean, over positive rows, of the precision at each one's score.
WITH cut AS (
    SELECT outcome, model_version, probability, observed, sum(observed) OVER above AS hits,
           count(*) OVER above AS alarms,
           count(*) OVER model AS predictions, (sum(observed) OVER model)::BIGINT AS positives
    FROM grid_outcomes
    WINDOW model AS (PARTITION BY outcome, model_version),
           above AS (PARTITION BY outcome, model_version ORDER BY probability DESC)
)
SELECT outcome, model_version, predictions, positives, probability AS threshold, 2 * hits / (alarms + positives) AS f1,
       hits / alarms AS "precision", hits / greatest(positives, 1) AS recall,
       avg(hits / alarms) FILTER (observed = 1 AND positives < predictions)
           OVER (PARTITION BY outcome, model_version) AS average_precision
FROM cut
QUALIFY row_number() OVER (PARTITION BY outcome, model_version ORDER BY f1 DESC, probability) = 1
