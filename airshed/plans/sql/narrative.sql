-- One paragraph built from the findings.
WITH em AS (SELECT month AS k, avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS mean FROM daily_store GROUP BY month), es AS (SELECT location AS k, avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS mean FROM daily_store GROUP BY location),
mm AS (SELECT arg_max(k, (mean, -k)) AS hi, arg_min(k, (mean, k)) AS lo FROM em WHERE mean IS NOT NULL HAVING count(*) > 0),
ss AS (SELECT arg_max(k, (mean, -k)) AS hi, arg_min(k, (mean, k)) AS lo FROM es WHERE mean IS NOT NULL HAVING count(*) > 0),
c AS (SELECT CASE WHEN isnan(corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_temperature) THEN NULL ELSE avg_temperature END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END AS pm25_temperature, CASE WHEN isnan(corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END)) THEN NULL ELSE corr(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END, CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) END AS pm25_humidity FROM daily_store)
SELECT printf('Mean PM2.5 by month: highest in %d, lowest in %d. Mean PM2.5 by station: highest at %d, lowest at %d.', mm.hi, mm.lo, ss.hi, ss.lo)
       || CASE WHEN c.pm25_temperature < -0.2 THEN printf(' Daily PM2.5 and temperature correlate at %.2f: more on cold days.', c.pm25_temperature) ELSE '' END
       || CASE WHEN c.pm25_humidity < -0.2 THEN printf(' Daily PM2.5 and humidity correlate at %.2f: more at low humidity.', c.pm25_humidity) ELSE '' END AS narrative
FROM mm, ss, c
