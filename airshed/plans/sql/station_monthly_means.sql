-- The five means per station, year and month.
SELECT location, year, month, count(*) AS rows, avg(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) AS avg_PM10, avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS avg_PM2_5, avg(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END) AS avg_temperature, avg(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END) AS avg_humidity, avg(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END) AS avg_pressure
FROM daily_store GROUP BY location, year, month
