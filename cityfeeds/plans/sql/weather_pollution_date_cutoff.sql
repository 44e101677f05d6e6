-- Chosen columns of the filtered hourly pairs up to midnight of a date cast from text.
WITH w AS (
  SELECT city, strptime(time, '%Y-%m-%dT%H:%M') AS time, temperature_2m, rain
  FROM weather_raw
), p AS (
  SELECT city, make_timestamp((timestamp - (timestamp % 3600 + 3600) % 3600 + 1800) * 1000000) AS time,
         pm2_5, co, o3
  FROM pollution_raw
)
SELECT w.city, w.time, temperature_2m, rain, pm2_5, co, o3
FROM w JOIN p ON w.city = p.city AND w.time = p.time
WHERE w.city IN ('Halvarden')
  AND w.time BETWEEN TIMESTAMP '2025-10-01 18:30:00' AND TIMESTAMP '2025-10-03 00:00:00'
  AND w.time <= CAST(CAST('2025-10-02 11:30:00' AS TIMESTAMP) AS DATE)
