-- Every station ranked by mean PM2.5, worst first.
WITH m AS (SELECT location, avg(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) AS avg_PM10, avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS avg_PM2_5 FROM daily_store GROUP BY location)
SELECT row_number() OVER (ORDER BY avg_PM2_5 DESC NULLS LAST, location) AS rank, location, avg_PM2_5, avg_PM10
FROM m
