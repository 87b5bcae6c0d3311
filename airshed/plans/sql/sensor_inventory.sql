-- One line per sensor: sites, span, readings, incomplete readings, model names.
WITH both_feeds AS (
  SELECT 'pollution' AS feed, sensor_id, location, "timestamp", sensor_type,
         NOT (P1 IS NOT NULL AND NOT isnan(P1) AND P2 IS NOT NULL AND NOT isnan(P2)) AS incomplete
  FROM pm_readings
  UNION ALL
  SELECT 'weather', sensor_id, location, "timestamp", sensor_type,
         NOT (temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity) AND pressure IS NOT NULL AND NOT isnan(pressure))
  FROM weather_readings
)
SELECT feed, sensor_id, count(DISTINCT location) AS locations, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts, count(*) AS readings, count(*) FILTER (WHERE incomplete) AS incomplete,
       list_sort(list_distinct(list(upper(regexp_replace(sensor_type, '^\s+|\s+$', '', 'g'))))) AS sensor_types
FROM both_feeds GROUP BY feed, sensor_id
