-- Per feed and sensor: readings and those carrying a known fault value.
WITH f AS (
  SELECT 'pollution' AS feed, sensor_id,
         coalesce((NOT isnan(P1) AND P1 >= 999.9) OR (NOT isnan(P2) AND P2 >= 999.9), false) AS at_ceiling,
         coalesce(P1 < 0 OR P2 < 0, false) AS negative,
         false AS error_temperature, false AS zero_pressure, false AS saturated_humidity
  FROM pm_readings
  UNION ALL
  SELECT 'weather', sensor_id, false, false,
         coalesce(temperature = -145.75, false), coalesce(pressure = 0, false), coalesce(humidity = 100, false)
  FROM weather_readings
)
SELECT feed, sensor_id, count(*) AS readings,
       count(*) FILTER (WHERE at_ceiling OR negative OR error_temperature OR zero_pressure OR saturated_humidity) AS faulty,
       count(*) FILTER (WHERE at_ceiling) AS at_ceiling, count(*) FILTER (WHERE negative) AS negative,
       count(*) FILTER (WHERE error_temperature) AS error_temperature,
       count(*) FILTER (WHERE zero_pressure) AS zero_pressure,
       count(*) FILTER (WHERE saturated_humidity) AS saturated_humidity
FROM f GROUP BY feed, sensor_id
