WITH overall AS (
    SELECT outcome, quantile_cont(minutes, 0.5) AS median_min, quantile_cont(minutes, 0.75) AS p75_min,
           quantile_cont(minutes, 0.9) AS p90_min,
           avg((minutes = 15)::INT) AS share_single_step, avg((minutes > 120)::INT) AS share_over_2h
    FROM stockout_episodes
    GROUP BY ALL
), lengths AS (
    SELECT outcome, minutes, count(*) AS episodes FROM stockout_episodes GROUP BY ALL
)
SELECT lengths.*,
       sum(episodes) OVER (PARTITION BY outcome ORDER BY minutes DESC) / sum(episodes) OVER (PARTITION BY outcome)
           AS share_at_least,
       overall.* EXCLUDE (outcome)
FROM lengths JOIN overall USING (outcome)
