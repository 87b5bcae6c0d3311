-- Per feed and file, lines repeating an earlier line of the feed (files in name order).
SELECT 'pollution' AS feed, f.source_file, f.rows, f.rows - coalesce(o.originals, 0) AS repeated
FROM (SELECT source_file, count(*) AS rows FROM pm_readings GROUP BY source_file) f
LEFT JOIN (SELECT first_file AS source_file, count(*) AS originals
           FROM (SELECT min(source_file) AS first_file FROM pm_readings GROUP BY sensor_id, sensor_type, location, lat, lon, "timestamp", P1, durP1, ratioP1, P2, durP2, ratioP2)
           GROUP BY first_file) o
  ON f.source_file = o.source_file
UNION ALL
SELECT 'weather' AS feed, f.source_file, f.rows, f.rows - coalesce(o.originals, 0) AS repeated
FROM (SELECT source_file, count(*) AS rows FROM weather_readings GROUP BY source_file) f
LEFT JOIN (SELECT first_file AS source_file, count(*) AS originals
           FROM (SELECT min(source_file) AS first_file FROM weather_readings GROUP BY sensor_id, sensor_type, location, lat, lon, "timestamp", pressure, altitude, pressure_sealevel, temperature, humidity)
           GROUP BY first_file) o
  ON f.source_file = o.source_file
