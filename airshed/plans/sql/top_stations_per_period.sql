-- The five worst stations of every year and month.
WITH m AS (SELECT year, month, location, avg(CASE WHEN isnan(avg_PM10) THEN NULL ELSE avg_PM10 END) AS p10, avg(CASE WHEN isnan(avg_PM2_5) THEN NULL ELSE avg_PM2_5 END) AS p25
           FROM daily_store GROUP BY year, month, location),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY p25 DESC NULLS LAST, location) AS rk FROM m)
SELECT year, month, CAST(rk AS INTEGER) AS rank, location, (round_even((p25) * 100, 0) / 100 + 0.0) AS avg_PM2_5, (round_even((p10) * 100, 0) / 100 + 0.0) AS avg_PM10
FROM r WHERE rk <= 5
