WITH sizes AS (SELECT feed, count(*) AS all_rows FROM feed_elements GROUP BY ALL)
SELECT feed, field_name AS column_name, count(shape) AS rows_with_value,
       any_value(all_rows) - count(shape) AS null_rows, min(fetched_at) FILTER (shape IS NOT NULL) AS first_value_at
FROM feed_fields JOIN sizes USING (feed)
WHERE declared_shape IS NULL AND regexp_full_match(field_name, '[a-z][a-z0-9_]*')
GROUP BY ALL
