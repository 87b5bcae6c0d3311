-- Months holding data in 2022.
SELECT DISTINCT month FROM daily_store WHERE year = 2022 ORDER BY month
