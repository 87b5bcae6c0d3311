-- Per site and day, lines delivered and lines clean, per feed.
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
  SELECT location, CAST("timestamp" AS DATE) AS date, true AS is_pm, ("timestamp" IS NOT NULL AND location IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND P1 IS NOT NULL AND NOT isnan(P1) AND P2 IS NOT NULL AND NOT isnan(P2)) AS clean
  FROM pm_sel WHERE "timestamp" IS NOT NULL AND location IS NOT NULL
  UNION ALL
  SELECT location, CAST("timestamp" AS DATE), false, ("timestamp" IS NOT NULL AND location IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon) AND temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity) AND pressure IS NOT NULL AND NOT isnan(pressure))
  FROM wx_sel WHERE "timestamp" IS NOT NULL AND location IS NOT NULL
)
SELECT location, date,
       count(*) FILTER (WHERE is_pm) AS pm_rows, count(*) FILTER (WHERE is_pm AND clean) AS pm_clean,
       count(*) FILTER (WHERE NOT is_pm) AS weather_rows,
       count(*) FILTER (WHERE NOT is_pm AND clean) AS weather_clean
FROM both_feeds GROUP BY location, date
