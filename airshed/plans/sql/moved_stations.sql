-- Positions of sites seen at more than one position.
WITH pos AS (
  SELECT location, lat, lon, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS readings
  FROM pm_readings WHERE location IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
  GROUP BY location, lat, lon
)
SELECT * FROM pos WHERE location IN (SELECT location FROM pos GROUP BY location HAVING count(*) >= 2)
