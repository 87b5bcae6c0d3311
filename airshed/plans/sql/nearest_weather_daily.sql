-- Daily means of all particulate readings with the weather nearest in time, at most 300 s away.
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
), wx AS (
  SELECT location, "timestamp" AS t, avg(temperature) AS temperature, avg(humidity) AS humidity, avg(pressure) AS pressure
  FROM wx_clean GROUP BY ALL
), instants AS (
  SELECT DISTINCT location, "timestamp" AS at FROM pm_clean
), nearest AS (
  SELECT i.at, wx.* FROM instants i JOIN wx
    ON wx.location = i.location AND wx.t BETWEEN i.at - INTERVAL 300 SECOND AND i.at + INTERVAL 300 SECOND
  QUALIFY row_number() OVER (PARTITION BY i.location, i.at ORDER BY abs(epoch_us(wx.t) - epoch_us(i.at)), wx.t) = 1
)
SELECT p.location, p.lat, p.lon, p.date, avg(PM10) AS avg_PM10, avg(PM2_5) AS avg_PM2_5,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure,
       CAST(year(p.date) AS INTEGER) AS year, CAST(month(p.date) AS INTEGER) AS month, count(*) AS readings, count(n.t) AS paired
FROM pm_clean p LEFT JOIN nearest n ON n.location = p.location AND n.at = p."timestamp"
GROUP BY p.location, p.lat, p.lon, p.date
