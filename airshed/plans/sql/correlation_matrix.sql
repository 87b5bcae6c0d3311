-- Rounded Pearson matrix of the five metrics.
SELECT 'avg_PM10' AS metric_x, 'avg_PM10' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_PM10' AS metric_x, 'avg_PM2_5' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_PM10' AS metric_x, 'avg_temperature' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_PM10' AS metric_x, 'avg_humidity' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_PM10' AS metric_x, 'avg_pressure' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_PM2_5' AS metric_x, 'avg_PM10' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_PM2_5' AS metric_x, 'avg_PM2_5' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_PM2_5' AS metric_x, 'avg_temperature' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_PM2_5' AS metric_x, 'avg_humidity' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_PM2_5' AS metric_x, 'avg_pressure' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_temperature' AS metric_x, 'avg_PM10' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_temperature' AS metric_x, 'avg_PM2_5' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_temperature' AS metric_x, 'avg_temperature' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_temperature' AS metric_x, 'avg_humidity' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_temperature' AS metric_x, 'avg_pressure' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_humidity' AS metric_x, 'avg_PM10' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_humidity' AS metric_x, 'avg_PM2_5' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_humidity' AS metric_x, 'avg_temperature' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_humidity' AS metric_x, 'avg_humidity' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_humidity' AS metric_x, 'avg_pressure' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_pressure' AS metric_x, 'avg_PM10' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END, CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_pressure' AS metric_x, 'avg_PM2_5' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END, CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_pressure' AS metric_x, 'avg_temperature' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_pressure' AS metric_x, 'avg_humidity' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
UNION ALL
SELECT 'avg_pressure' AS metric_x, 'avg_pressure' AS metric_y, (round_even((CASE WHEN isnan(corr(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END, CASE WHEN isnan(avg_pressure) THEN NULL ELSE avg_pressure END) END) * 100, 0) / 100 + 0.0) AS correlation FROM daily_store
