-- PM2.5 of January 2022 on a grid of 0.005 degrees, weighted by inverse squared distance within 3000 m.
WITH p AS (
  SELECT location, lat, lon, avg(avg_PM2_5) AS v FROM daily_store
  WHERE year = 2022 AND month = 1 AND isfinite(lat) AND isfinite(lon) AND isfinite(avg_PM2_5) GROUP BY ALL
), box AS (
  SELECT CAST(floor(min(lat) / 0.005) AS BIGINT) - 20 AS s, CAST(floor(max(lat) / 0.005) AS BIGINT) + 20 AS n,
         CAST(floor(min(lon) / 0.005) AS BIGINT) - 20 AS w, CAST(floor(max(lon) / 0.005) AS BIGINT) + 20 AS e FROM p
), c AS (
  SELECT i, j, (i + 0.5::DOUBLE) * 0.005::DOUBLE AS clat, (j + 0.5::DOUBLE) * 0.005::DOUBLE AS clon
  FROM (SELECT unnest(range(s, n + 1)) AS i FROM box), (SELECT unnest(range(w, e + 1)) AS j FROM box)
), near AS (
  SELECT i, j, clat, clon, v, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(p.lat - clat) / 2), 2) + cos(radians(p.lat)) * cos(radians(clat)) * pow(sin(radians(p.lon - clon) / 2), 2)))) AS m FROM c, p
)
SELECT i AS lat_cell, j AS lon_cell, clat AS lat, clon AS lon, count(*) AS points,
       sum(v / pow(greatest(m, 1), 2)) / sum(1 / pow(greatest(m, 1), 2)) AS pm2_5
FROM near WHERE m <= 3000 GROUP BY ALL
