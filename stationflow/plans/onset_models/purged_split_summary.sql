SELECT outcome,
       CASE WHEN label_end_microseconds < epoch_us(TIMESTAMP '2025-10-31') THEN 'training'
            WHEN fetched_at >= TIMESTAMPTZ '2025-10-31 00:00:00+00' THEN 'validation' ELSE 'purged' END AS split,
       count(*) AS examples, sum(target)::BIGINT AS positives, avg(target) AS onset_share,
       min(fetched_at) AS first_poll, max(fetched_at) AS last_poll, count(DISTINCT target) = 2 AS has_both_classes
FROM onset_examples
WHERE target IS NOT NULL
GROUP BY ALL
