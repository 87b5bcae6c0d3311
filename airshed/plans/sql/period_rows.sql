-- All rows of January 2022.
SELECT location, lat, lon, date, avg_PM10, avg_PM2_5, avg_temperature, avg_humidity, avg_pressure, year, month FROM daily_store WHERE year = 2022 AND month = 1
