-- Per station: stored span, distinct days, missing days and longest gap.
WITH d AS (SELECT DISTINCT location, date FROM daily_store
), g AS (SELECT location, date, date_diff('day', lag(date) OVER (PARTITION BY location ORDER BY date), date) - 1 AS gap FROM d)
SELECT location, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY location
