-- Per site: clean lines of each feed and how many found a partner.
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
), keys_w AS (SELECT DISTINCT "timestamp", location, lat, lon FROM wx_clean
), keys_p AS (SELECT DISTINCT "timestamp", location, lat, lon FROM pm_clean
), p AS (
  SELECT p.location, count(*) AS n, count(k.location) AS paired FROM pm_clean p LEFT JOIN keys_w k
    ON p."timestamp" = k."timestamp" AND p.location = k.location AND p.lat = k.lat AND p.lon = k.lon
  GROUP BY p.location
), w AS (
  SELECT w.location, count(*) AS n, count(k.location) AS paired FROM wx_clean w LEFT JOIN keys_p k
    ON w."timestamp" = k."timestamp" AND w.location = k.location AND w.lat = k.lat AND w.lon = k.lon
  GROUP BY w.location
)
SELECT coalesce(p.location, w.location) AS location,
       coalesce(p.n, 0) AS pm_rows, coalesce(w.n, 0) AS weather_rows,
       coalesce(p.paired, 0) AS pm_paired, coalesce(w.paired, 0) AS weather_paired
FROM p FULL JOIN w ON p.location = w.location
