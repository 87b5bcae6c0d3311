-- Stations with the highest and lowest mean PM2.5.
WITH m AS (SELECT location AS k, avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS mean FROM daily_store GROUP BY location)
SELECT arg_max(k, (mean, -k)) AS worst_station, arg_min(k, (mean, k)) AS best_station
FROM m WHERE mean IS NOT NULL HAVING count(*) > 0
