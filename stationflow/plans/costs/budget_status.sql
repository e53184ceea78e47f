WITH spend AS (
    SELECT coalesce(sum(cost) FILTER (usage_date >= DATE '2025-11-01'), 0) AS this_month,
           coalesce(sum(cost) FILTER (usage_date = DATE '2025-11-06'), 0) AS this_day
    FROM priced_usage
)
SELECT round(this_month, 2)::DECIMAL(18, 2) AS month_to_date_usd, round(this_day, 2)::DECIMAL(18, 2) AS today_usd,
       this_month > 900 AS over_monthly, this_day > 100 AS over_daily, over_monthly OR over_daily AS over_budget
FROM spend
