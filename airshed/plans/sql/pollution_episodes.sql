-- Runs of consecutive dates on which a station's mean PM10 is above 50.
WITH d AS (
  SELECT location, date, avg(avg_PM10) AS pm10 FROM daily_store WHERE isfinite(avg_PM10) GROUP BY ALL HAVING avg(avg_PM10) > 50
), marked AS (
  SELECT *, CASE WHEN lag(date) OVER w = date - 1 THEN 0 ELSE 1 END AS starts FROM d WINDOW w AS (PARTITION BY location ORDER BY date)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY location ORDER BY date) AS run FROM marked
)
SELECT location, min(date) AS first_date, max(date) AS last_date, count(*) AS days, avg(pm10) AS mean_PM10, max(pm10) AS peak_PM10
FROM runs GROUP BY location, run
