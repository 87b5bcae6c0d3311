-- Selected particulate lines with keys and measures present.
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
)
SELECT * FROM pm_clean
