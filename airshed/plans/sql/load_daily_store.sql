-- Every stored row.
SELECT location, lat, lon, date, avg_PM10, avg_PM2_5, avg_temperature, avg_humidity, avg_pressure, year, month FROM daily_store
