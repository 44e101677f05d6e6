-- Each surviving incident with its city's weather at half past its UTC start hour.
WITH survivors AS (
  SELECT id, iconCat, magnitudeOfDelay, start, "end", lon, lat, city FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY start ASC NULLS LAST, city ASC NULLS LAST, iconCat ASC NULLS LAST,
               magnitudeOfDelay ASC NULLS LAST, "end" ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST) AS rn
    FROM incidents_raw) AS ranked
  WHERE rn = 1
), w AS (
  SELECT city, strptime(time, '%Y-%m-%dT%H:%M') AS time, temperature_2m, rain, wind_speed_10m
  FROM weather_raw
)
SELECT s.id, s.city, CAST(s.start AT TIME ZONE 'UTC' AS TIMESTAMP) AS start, s.iconCat, w.time,
       w.temperature_2m, w.rain, w.wind_speed_10m
FROM survivors s LEFT JOIN w
  ON s.city = w.city AND w.time = date_trunc('hour', CAST(s.start AT TIME ZONE 'UTC' AS TIMESTAMP)) + INTERVAL 30 MINUTE
