-- Months with the highest and lowest mean PM2.5.
WITH m AS (SELECT month AS k, avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS mean FROM daily_store GROUP BY month)
SELECT arg_max(k, (mean, -k)) AS highest_month, arg_min(k, (mean, k)) AS lowest_month
FROM m WHERE mean IS NOT NULL HAVING count(*) > 0
