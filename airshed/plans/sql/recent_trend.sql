-- The same trend over the 60 days ending at the stations' latest date.
WITH t AS (SELECT location, lat, lon, date, avg_PM10 AS value FROM daily_store WHERE location IN (1764, (SELECT min(location) FROM daily_store WHERE location <> 1764)))
SELECT * FROM t WHERE date BETWEEN (SELECT max(date) FROM t) - INTERVAL 60 DAY AND (SELECT max(date) FROM t)
ORDER BY date, location, lat, lon
