-- Every usage record with its cost under all prices in force at its start; null if there are none.
SELECT *, (
    SELECT sum(usage_quantity::DECIMAL(28, 6) * pricing."default") FROM list_prices AS p
    WHERE p.sku_name = u.sku_name AND price_start_time <= usage_start_time
      AND (price_end_time IS NULL OR usage_start_time < price_end_time)
) AS cost
FROM billing_usage AS u
