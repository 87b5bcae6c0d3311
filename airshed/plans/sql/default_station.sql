-- Smallest station of January 2022, or no row.
SELECT min(location) AS location FROM daily_store WHERE year = 2022 AND month = 1 HAVING count(*) > 0
