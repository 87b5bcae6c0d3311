-- Reading keys held by two or more clean lines of one feed.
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
), both_feeds AS (
  SELECT 'pollution' AS feed, "timestamp", location, lat, lon, sensor_id FROM pm_sel WHERE "timestamp" IS NOT NULL AND location IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND P1 IS NOT NULL AND NOT isnan(P1) AND P2 IS NOT NULL AND NOT isnan(P2)
  UNION ALL
  SELECT 'weather', "timestamp", location, lat, lon, sensor_id FROM wx_sel WHERE "timestamp" IS NOT NULL AND location IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity) AND pressure IS NOT NULL AND NOT isnan(pressure)
)
SELECT feed, "timestamp", location, lat, lon, count(*) AS rows, count(DISTINCT sensor_id) AS sensors
FROM both_feeds GROUP BY feed, "timestamp", location, lat, lon HAVING count(*) >= 2
