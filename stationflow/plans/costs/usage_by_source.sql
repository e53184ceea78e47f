SELECT usage_date, coalesce(usage_metadata.notebook_path, usage_metadata.job_id, billing_origin_product, 'unknown')
           AS source,
       round(sum(usage_quantity), 3)::DECIMAL(18, 3) AS units,
       round(coalesce(sum(usage_quantity) FILTER (cost IS NULL), 0), 3)::DECIMAL(18, 3) AS unpriced_units,
       round(coalesce(sum(cost), 0), 2)::DECIMAL(18, 2) AS cost_usd, max(usage_end_time) AS latest_usage_recorded
FROM priced_usage
GROUP BY ALL
