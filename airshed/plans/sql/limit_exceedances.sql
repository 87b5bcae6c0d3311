-- Per station and year: days over the PM10 daily limit (50) and the PM2.5 guideline (15).
WITH d AS (SELECT DISTINCT location, date, avg_PM10, avg_PM2_5, lat, lon FROM daily_store),
day AS (
  SELECT location, date,
         avg(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) AS pm10,
         avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS pm25
  FROM d GROUP BY location, date
)
SELECT location, CAST(year(date) AS INTEGER) AS year, count(*) AS days,
       count(*) FILTER (WHERE pm10 > 50) AS pm10_days_over,
       count(*) FILTER (WHERE pm25 > 15) AS pm25_days_over,
       max(pm10) AS max_pm10,
       count(*) FILTER (WHERE pm10 > 50) <= 35 AS pm10_compliant
FROM day GROUP BY location, year(date)
