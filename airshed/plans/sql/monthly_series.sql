-- The monthly profile as one row per pollutant.
WITH p AS (SELECT month, avg(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) AS a, avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS b FROM daily_store GROUP BY month)
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name, 'avg_PM10' AS pollutant, a AS value FROM p
UNION ALL
SELECT month, strftime(make_date(2000, month, 1), '%b'), 'avg_PM2_5', b FROM p
