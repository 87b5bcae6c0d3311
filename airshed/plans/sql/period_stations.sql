-- Stations with data in January 2022.
SELECT DISTINCT location FROM daily_store WHERE year = 2022 AND month = 1
