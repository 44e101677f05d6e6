-- Every incident's first report with the newest weather of its city at or before its start.
WITH survivors AS (
  SELECT id, iconCat, start, "end", city FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY start ASC NULLS LAST, city ASC NULLS LAST, iconCat ASC NULLS LAST,
               magnitudeOfDelay ASC NULLS LAST, "end" ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST) AS rn
    FROM incidents_raw) AS ranked
  WHERE rn = 1
),
slots AS (
  SELECT city, strptime(time, '%Y-%m-%dT%H:%M') AS slot, temperature_2m, rain, wind_speed_10m, weather_code FROM weather_raw
),
matched AS (
  SELECT s.id, s.city, CAST(s.start AT TIME ZONE 'UTC' AS TIMESTAMP) AS start, s.iconCat,
         w.slot, w.temperature_2m, w.rain, w.wind_speed_10m, w.weather_code,
         row_number() OVER (
           PARTITION BY s.id
           ORDER BY w.slot DESC NULLS LAST, w.temperature_2m ASC NULLS LAST, w.rain ASC NULLS LAST,
                    w.wind_speed_10m ASC NULLS LAST, w.weather_code ASC NULLS LAST) AS rn
  FROM survivors s
  LEFT JOIN slots w ON w.city = s.city AND w.slot <= CAST(s.start AT TIME ZONE 'UTC' AS TIMESTAMP)
)
SELECT id, city, start, iconCat, slot AS weather_time, temperature_2m, rain, wind_speed_10m, weather_code
FROM matched WHERE rn = 1
