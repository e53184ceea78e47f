SELECT usage_date, round(sum(cost), 2)::DECIMAL(18, 2) AS cost_usd
FROM priced_usage
WHERE usage_date >= DATE '2025-11-06' - 14 AND cost IS NOT NULL
GROUP BY ALL
