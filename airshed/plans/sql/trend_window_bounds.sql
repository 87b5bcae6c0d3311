-- The 60-day window ending at station 1764's latest date.
WITH b AS (SELECT max(date) AS last_date FROM daily_store WHERE location = 1764)
SELECT CAST(last_date - INTERVAL 60 DAY AS DATE) AS first_date, last_date,
       strftime(last_date - INTERVAL 60 DAY, '%Y-%m-%d') AS first_text, strftime(last_date, '%Y-%m-%d') AS last_text
FROM b WHERE last_date IS NOT NULL
