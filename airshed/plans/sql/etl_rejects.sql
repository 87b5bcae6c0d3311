-- Selected lines the cleaning drops, with the first failing column.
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
), pm AS (
  SELECT 'pollution' AS feed, source_file, sensor_id, location, "timestamp",
         CASE WHEN "timestamp" IS NULL THEN 'timestamp' WHEN location IS NULL THEN 'location'
              WHEN lat IS NULL OR isnan(lat) THEN 'lat' WHEN lon IS NULL OR isnan(lon) THEN 'lon'
              WHEN P1 IS NULL OR isnan(P1) THEN 'P1' WHEN P2 IS NULL OR isnan(P2) THEN 'P2' END AS reason
  FROM pm_sel
), wx AS (
  SELECT 'weather' AS feed, source_file, sensor_id, location, "timestamp",
         CASE WHEN "timestamp" IS NULL THEN 'timestamp' WHEN location IS NULL THEN 'location'
              WHEN lat IS NULL OR isnan(lat) THEN 'lat' WHEN lon IS NULL OR isnan(lon) THEN 'lon'
              WHEN temperature IS NULL OR isnan(temperature) THEN 'temperature'
              WHEN humidity IS NULL OR isnan(humidity) THEN 'humidity'
              WHEN pressure IS NULL OR isnan(pressure) THEN 'pressure' END AS reason
  FROM wx_sel
)
SELECT * FROM pm WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM wx WHERE reason IS NOT NULL
