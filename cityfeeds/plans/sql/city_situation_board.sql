-- Newest weather, air quality and running incidents of each city on 2025-11-30 at noon UTC.
WITH survivors AS (
  SELECT id, iconCat, magnitudeOfDelay, start, "end", city FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY start ASC NULLS LAST, city ASC NULLS LAST, iconCat ASC NULLS LAST,
               magnitudeOfDelay ASC NULLS LAST, "end" ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST) AS rn
    FROM incidents_raw) AS ranked
  WHERE rn = 1
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY slot DESC, temperature_2m ASC NULLS LAST, rain ASC NULLS LAST, weather_code ASC NULLS LAST) AS rn
  FROM (SELECT *, strptime(time, '%Y-%m-%dT%H:%M') AS slot FROM weather_raw)
  WHERE slot > TIMESTAMP '2025-11-29 12:00:00' AND slot <= TIMESTAMP '2025-11-30 12:00:00'
),
p AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY timestamp DESC, aqi ASC NULLS LAST, pm2_5 ASC NULLS LAST) AS rn
  FROM pollution_raw WHERE timestamp > 1764417600 AND timestamp <= 1764504000
),
i AS (
  SELECT city, count(*) AS running, max(magnitudeOfDelay) AS magnitude FROM survivors
  WHERE start > TIMESTAMPTZ '2025-11-29 12:00:00+00' AND start <= TIMESTAMPTZ '2025-11-30 12:00:00+00'
    AND ("end" IS NULL OR "end" > TIMESTAMPTZ '2025-11-30 12:00:00+00')
  GROUP BY city
)
SELECT c.city_id, c.city, w.slot AS weather_time, w.temperature_2m, w.rain, w.weather_code,
       make_timestamp(p.timestamp * 1000000) AS sample_time, p.aqi, p.pm2_5,
       coalesce(i.running, 0) AS running_incidents, i.magnitude AS max_magnitude
FROM city_areas c
LEFT JOIN w ON w.city = c.city AND w.rn = 1
LEFT JOIN p ON p.city = c.city AND p.rn = 1
LEFT JOIN i ON i.city = c.city
