-- Rows, stations and station-days per year and month.
SELECT year, month, count(*) AS rows, count(DISTINCT location) AS stations,
       count(DISTINCT (location, date)) AS station_days
FROM daily_store GROUP BY year, month
