-- Least-squares fit of PM2.5 on temperature and humidity, closed form.
WITH t AS (SELECT avg_PM2_5 AS y, avg_temperature AS x1, avg_humidity AS x2 FROM daily_store
           WHERE avg_PM2_5 IS NOT NULL AND NOT isnan(avg_PM2_5) AND avg_temperature IS NOT NULL AND NOT isnan(avg_temperature) AND avg_humidity IS NOT NULL AND NOT isnan(avg_humidity)),
m AS (SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
             covar_samp(x1, x1) AS s11, covar_samp(x2, x2) AS s22, covar_samp(x1, x2) AS s12,
             covar_samp(x1, y) AS s1y, covar_samp(x2, y) AS s2y, covar_samp(y, y) AS syy FROM t),
b AS (SELECT *, s11 * s22 - s12 * s12 AS det FROM m),
c AS (SELECT *, CASE WHEN n >= 3 AND abs(det) > 1e-12 * s11 * s22 THEN (s22 * s1y - s12 * s2y) / det END AS b1,
                CASE WHEN n >= 3 AND abs(det) > 1e-12 * s11 * s22 THEN (s11 * s2y - s12 * s1y) / det END AS b2 FROM b)
SELECT n AS rows, my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_temperature, b2 AS coef_humidity,
       CASE WHEN syy <> 0 THEN (b1 * s1y + b2 * s2y) / syy END AS r2
FROM c
