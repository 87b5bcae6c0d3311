-- Per raw file, readings from a month other than the one in its name.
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
  SELECT 'pollution' AS feed, source_file, "timestamp" FROM pm_sel
  UNION ALL SELECT 'weather', source_file, "timestamp" FROM wx_sel
), named AS (
  SELECT *, regexp_extract(substr(source_file, 26), '^([0-9]{4})-([0-9]{2})', 0) AS fm,
         regexp_extract(substr(source_file, 26), '^([0-9]{4})-([0-9]{2})', 2) AS mm
  FROM both_feeds
), valid AS (
  SELECT feed, source_file, fm AS file_month, "timestamp",
         "timestamp" IS NOT NULL AND strftime("timestamp", '%Y-%m') <> fm AS other
  FROM named WHERE fm <> '' AND CAST(mm AS INTEGER) BETWEEN 1 AND 12
)
SELECT feed, source_file, file_month, count(*) AS rows,
       count(*) FILTER (WHERE other) AS other_month_rows,
       min("timestamp") FILTER (WHERE other) AS earliest
FROM valid GROUP BY feed, source_file, file_month
HAVING count(*) FILTER (WHERE other) > 0
