-- Per station, Pearson of PM2.5 with temperature and humidity.
SELECT location, count(*) AS days, CASE WHEN isnan(corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END AS pm25_temperature, CASE WHEN isnan(corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END AS pm25_humidity FROM daily_store GROUP BY location
