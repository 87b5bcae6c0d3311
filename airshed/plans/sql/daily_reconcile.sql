-- Stored versus fresh daily rows over the months both hold.
WITH pm_sel AS (
  SELECT * FROM pm_readings
  WHERE starts_with(source_file, '/data/raw/sensor-archive/')
    AND strpos(substr(source_file, 26), '/') = 0
    AND strpos(substr(source_file, 26), 'sds011sof') > 0
), wx_sel AS (
  SELECT * FROM weather_readings
  WHERE starts_with(source_file, '/data/raw/sensor-archive/')
    AND strpos(substr(source_file, 26), '/') = 0
    AND strpos(substr(source_file, 26), 'bme280sof') > 0
), pm_clean AS (
  SELECT "timestamp", location, lat, lon, CAST("timestamp" AS DATE) AS date, P1 AS PM10, P2 AS PM2_5
  FROM pm_sel WHERE "timestamp" IS NOT NULL AND location IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND P1 IS NOT NULL AND NOT isnan(P1) AND P2 IS NOT NULL AND NOT isnan(P2)
), wx_clean AS (
  SELECT "timestamp", location, lat, lon, CAST("timestamp" AS DATE) AS date, temperature, humidity, pressure
  FROM wx_sel WHERE "timestamp" IS NOT NULL AND location IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity) AND pressure IS NOT NULL AND NOT isnan(pressure)
), joined AS (
  SELECT p."timestamp", p.location, p.lat, p.lon, p.date, PM10, PM2_5, temperature, humidity, pressure
  FROM pm_clean p JOIN wx_clean w
    ON p."timestamp" = w."timestamp" AND p.location = w.location AND p.lat = w.lat AND p.lon = w.lon
), daily AS (
  SELECT location, lat, lon, date,
         avg(PM10) AS avg_PM10, avg(PM2_5) AS avg_PM2_5, avg(temperature) AS avg_temperature,
         avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
  FROM joined GROUP BY location, lat, lon, date
), store AS (SELECT DISTINCT location, lat, lon, date, avg_PM10, avg_PM2_5, avg_temperature, avg_humidity, avg_pressure, year, month FROM daily_store
), months AS (SELECT DISTINCT year, month FROM store INTERSECT SELECT DISTINCT year, month FROM daily
), s AS (
  SELECT location, lat, lon, date, count(*) AS n, min(avg_PM10) AS a, min(avg_PM2_5) AS b,
         min(avg_temperature) AS c, min(avg_humidity) AS d, min(avg_pressure) AS e
  FROM store WHERE (year, month) IN (SELECT (year, month) FROM months)
  GROUP BY location, lat, lon, date
), f AS (
  SELECT location, lat, lon, date, avg_PM10 AS a, avg_PM2_5 AS b, avg_temperature AS c,
         avg_humidity AS d, avg_pressure AS e
  FROM daily WHERE (year, month) IN (SELECT (year, month) FROM months)
)
SELECT coalesce(s.location, f.location) AS location, coalesce(s.lat, f.lat) AS lat,
       coalesce(s.lon, f.lon) AS lon, coalesce(s.date, f.date) AS date,
       CASE WHEN s.n IS NULL THEN 'fresh_only' WHEN f.location IS NULL THEN 'store_only'
            WHEN s.n = 1 AND abs(s.a - f.a) <= 1e-9 * greatest(abs(s.a), abs(f.a))
                 AND abs(s.b - f.b) <= 1e-9 * greatest(abs(s.b), abs(f.b))
                 AND abs(s.c - f.c) <= 1e-9 * greatest(abs(s.c), abs(f.c))
                 AND abs(s.d - f.d) <= 1e-9 * greatest(abs(s.d), abs(f.d))
                 AND abs(s.e - f.e) <= 1e-9 * greatest(abs(s.e), abs(f.e)) THEN 'equal'
            ELSE 'differ' END AS status
FROM s FULL JOIN f ON s.location = f.location AND s.lat = f.lat AND s.lon = f.lon AND s.date = f.date
