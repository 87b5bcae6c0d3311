-- Year-months whose rows were stored more than once.
WITH g AS (SELECT year, month, count(*) AS n FROM daily_store GROUP BY location, lat, lon, date, avg_PM10, avg_PM2_5, avg_temperature, avg_humidity, avg_pressure, year, month)
SELECT year, month, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM g GROUP BY year, month HAVING sum(n) > count(*)
