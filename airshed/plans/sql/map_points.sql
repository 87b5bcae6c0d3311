-- Map points of January 2022 with two-decimal labels.
SELECT location, lat, lon, date, avg_PM2_5 AS size, avg_PM10 AS colour,
       printf('%.2f', (round_even((avg_PM10) * 100, 0) / 100 + 0.0)) AS pm10_label,
       printf('%.2f', (round_even((avg_PM2_5) * 100, 0) / 100 + 0.0)) AS pm2_5_label,
       printf('%.2f', (round_even((avg_temperature) * 100, 0) / 100 + 0.0)) AS temperature_label,
       printf('%.2f', (round_even((avg_humidity) * 100, 0) / 100 + 0.0)) AS humidity_label,
       printf('%.2f', (round_even((avg_pressure) * 100, 0) / 100 + 0.0)) AS pressure_label,
       printf('%d-%02d', year, month) AS period
FROM daily_store WHERE year = 2022 AND month = 1
