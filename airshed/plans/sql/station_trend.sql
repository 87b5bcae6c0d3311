-- PM10 over time for station 1764 and the smallest other station.
SELECT location, lat, lon, date, avg_PM10 AS value FROM daily_store
WHERE location IN (1764, (SELECT min(location) FROM daily_store WHERE location <> 1764))
ORDER BY date, location, lat, lon
