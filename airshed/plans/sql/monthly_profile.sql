-- Mean PM10 and PM2.5 per calendar month.
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       avg(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) AS avg_PM10, avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS avg_PM2_5
FROM daily_store GROUP BY month ORDER BY month
