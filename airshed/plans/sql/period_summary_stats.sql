-- Rounded statistics of the five metrics over January 2022.
SELECT 'avg_PM10' AS metric, count(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) AS count, (round_even((avg(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END)) * 100, 0) / 100 + 0.0) AS mean,
       (round_even((stddev_samp(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END)) * 100, 0) / 100 + 0.0) AS std, (round_even((min(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END)) * 100, 0) / 100 + 0.0) AS min,
       (round_even((quantile_cont(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, 0.25)) * 100, 0) / 100 + 0.0) AS p25, (round_even((quantile_cont(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, 0.5)) * 100, 0) / 100 + 0.0) AS p50,
       (round_even((quantile_cont(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, 0.75)) * 100, 0) / 100 + 0.0) AS p75, (round_even((max(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END)) * 100, 0) / 100 + 0.0) AS max
FROM daily_store WHERE year = 2022 AND month = 1 HAVING count(*) > 0
UNION ALL
SELECT 'avg_PM2_5' AS metric, count(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS count, (round_even((avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) * 100, 0) / 100 + 0.0) AS mean,
       (round_even((stddev_samp(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) * 100, 0) / 100 + 0.0) AS std, (round_even((min(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) * 100, 0) / 100 + 0.0) AS min,
       (round_even((quantile_cont(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, 0.25)) * 100, 0) / 100 + 0.0) AS p25, (round_even((quantile_cont(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, 0.5)) * 100, 0) / 100 + 0.0) AS p50,
       (round_even((quantile_cont(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, 0.75)) * 100, 0) / 100 + 0.0) AS p75, (round_even((max(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) * 100, 0) / 100 + 0.0) AS max
FROM daily_store WHERE year = 2022 AND month = 1 HAVING count(*) > 0
UNION ALL
SELECT 'avg_temperature' AS metric, count(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END) AS count, (round_even((avg(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END)) * 100, 0) / 100 + 0.0) AS mean,
       (round_even((stddev_samp(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END)) * 100, 0) / 100 + 0.0) AS std, (round_even((min(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END)) * 100, 0) / 100 + 0.0) AS min,
       (round_even((quantile_cont(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, 0.25)) * 100, 0) / 100 + 0.0) AS p25, (round_even((quantile_cont(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, 0.5)) * 100, 0) / 100 + 0.0) AS p50,
       (round_even((quantile_cont(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, 0.75)) * 100, 0) / 100 + 0.0) AS p75, (round_even((max(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END)) * 100, 0) / 100 + 0.0) AS max
FROM daily_store WHERE year = 2022 AND month = 1 HAVING count(*) > 0
UNION ALL
SELECT 'avg_humidity' AS metric, count(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END) AS count, (round_even((avg(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END)) * 100, 0) / 100 + 0.0) AS mean,
       (round_even((stddev_samp(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END)) * 100, 0) / 100 + 0.0) AS std, (round_even((min(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END)) * 100, 0) / 100 + 0.0) AS min,
       (round_even((quantile_cont(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, 0.25)) * 100, 0) / 100 + 0.0) AS p25, (round_even((quantile_cont(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, 0.5)) * 100, 0) / 100 + 0.0) AS p50,
       (round_even((quantile_cont(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, 0.75)) * 100, 0) / 100 + 0.0) AS p75, (round_even((max(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END)) * 100, 0) / 100 + 0.0) AS max
FROM daily_store WHERE year = 2022 AND month = 1 HAVING count(*) > 0
UNION ALL
SELECT 'avg_pressure' AS metric, count(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END) AS count, (round_even((avg(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END)) * 100, 0) / 100 + 0.0) AS mean,
       (round_even((stddev_samp(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END)) * 100, 0) / 100 + 0.0) AS std, (round_even((min(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END)) * 100, 0) / 100 + 0.0) AS min,
       (round_even((quantile_cont(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, 0.25)) * 100, 0) / 100 + 0.0) AS p25, (round_even((quantile_cont(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, 0.5)) * 100, 0) / 100 + 0.0) AS p50,
       (round_even((quantile_cont(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, 0.75)) * 100, 0) / 100 + 0.0) AS p75, (round_even((max(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END)) * 100, 0) / 100 + 0.0) AS max
FROM daily_store WHERE year = 2022 AND month = 1 HAVING count(*) > 0
