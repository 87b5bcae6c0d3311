-- Correlation of daily PM2.5 for all pairs of stations at most 1500 m apart.
WITH d AS (
  SELECT location, lat, lon, date, avg(avg_PM2_5) AS v FROM daily_store
  WHERE isfinite(lat) AND isfinite(lon) AND isfinite(avg_PM2_5) GROUP BY ALL
), s AS (SELECT DISTINCT location, lat, lon FROM d),
pairs AS (
  SELECT a.location AS location_a, a.lat AS lat_a, a.lon AS lon_a, b.location AS location_b, b.lat AS lat_b, b.lon AS lon_b,
         2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) AS distance_m
  FROM s a JOIN s b ON a.location < b.location
), both_sides AS (
  SELECT a.location AS location_a, a.lat AS lat_a, a.lon AS lon_a, b.location AS location_b, b.lat AS lat_b, b.lon AS lon_b, a.v AS x, b.v AS y
  FROM d a JOIN d b ON a.date = b.date AND a.location < b.location
), r AS (
  SELECT location_a, lat_a, lon_a, location_b, lat_b, lon_b, count(*) AS n,
         CASE WHEN count(*) > 1 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
  FROM both_sides GROUP BY ALL
)
SELECT pairs.*, coalesce(n, 0) AS common_days, correlation
FROM pairs LEFT JOIN r USING (location_a, lat_a, lon_a, location_b, lat_b, lon_b) WHERE distance_m <= 1500
