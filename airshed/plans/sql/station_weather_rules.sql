-- Weather rules that fire per station.
WITH c AS (SELECT location, CASE WHEN isnan(corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END AS pm25_temperature, CASE WHEN isnan(corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END AS pm25_humidity FROM daily_store GROUP BY location)
SELECT location, 'cold' AS rule, pm25_temperature AS correlation FROM c WHERE pm25_temperature < -0.2
UNION ALL
SELECT location, 'low_humidity', pm25_humidity FROM c WHERE pm25_humidity < -0.2
