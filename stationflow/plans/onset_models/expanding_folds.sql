WITH labelled AS (
    SELECT * FROM onset_examples WHERE target IS NOT NULL
), spans AS (
    SELECT outcome, min(fetched_at) AS first_at, max(fetched_at) AS last_at FROM labelled GROUP BY ALL
), folds AS (
    SELECT outcome, fold::INT AS fold, first_at + to_hours(24 * (30 + 7 * fold)) AS train_end,
           train_end + INTERVAL 40 MINUTE AS validation_start, validation_start + INTERVAL 168 HOUR AS validation_end
    FROM spans, unnest(range(date_diff('week', first_at, last_at))) AS weeks(fold)
    WHERE validation_end <= last_at
)
SELECT folds.*,
       count(*) FILTER (fetched_at < train_end) AS train_examples,
       count(*) FILTER (fetched_at < train_end AND target = 1) AS train_positives,
       count(*) FILTER (fetched_at >= validation_start AND fetched_at < validation_end) AS validation_examples,
       count(*) FILTER (fetched_at >= validation_start AND fetched_at < validation_end AND target = 1)
           AS validation_positives
FROM folds JOIN labelled USING (outcome)
GROUP BY ALL
