-- Pearson correlation of each weather and pollution measure over the hourly pairs of a city.
WITH w AS (
  SELECT city, strptime(time, '%Y-%m-%dT%H:%M') AS time,
         temperature_2m, relative_humidity_2m, rain, snowfall, wind_speed_10m,
         wind_direction_10m, soil_moisture_0_1cm, weather_code
  FROM weather_raw
), p AS (
  SELECT city, make_timestamp((timestamp - (timestamp % 3600 + 3600) % 3600 + 1800) * 1000000) AS time,
         timestamp, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
  FROM pollution_raw
), pairs AS (
  SELECT w.city, x.measure AS weather_measure, y.measure AS pollution_measure, x.v AS x, y.v AS y
  FROM w JOIN p ON w.city = p.city AND w.time = p.time,
    LATERAL (VALUES ('temperature_2m', CAST(w.temperature_2m AS DOUBLE)),
      ('relative_humidity_2m', CAST(w.relative_humidity_2m AS DOUBLE)),
      ('rain', CAST(w.rain AS DOUBLE)),
      ('snowfall', CAST(w.snowfall AS DOUBLE)),
      ('wind_speed_10m', CAST(w.wind_speed_10m AS DOUBLE)),
      ('soil_moisture_0_1cm', CAST(w.soil_moisture_0_1cm AS DOUBLE))) AS x(measure, v),
    LATERAL (VALUES ('aqi', CAST(p.aqi AS DOUBLE)), ('co', CAST(p.co AS DOUBLE)), ('no', CAST(p.no AS DOUBLE)), ('no2', CAST(p.no2 AS DOUBLE)), ('o3', CAST(p.o3 AS DOUBLE)), ('so2', CAST(p.so2 AS DOUBLE)), ('pm2_5', CAST(p.pm2_5 AS DOUBLE)), ('pm10', CAST(p.pm10 AS DOUBLE)), ('nh3', CAST(p.nh3 AS DOUBLE))) AS y(measure, v)
), complete AS (
  SELECT *, x IS NOT NULL AND y IS NOT NULL AS has_both FROM pairs
)
SELECT city, weather_measure, pollution_measure, count(*) FILTER (has_both) AS pairs,
       CASE WHEN count(DISTINCT x) FILTER (has_both) > 1 AND count(DISTINCT y) FILTER (has_both) > 1
            THEN round(corr(x, y) FILTER (has_both), 3) END AS correlation
FROM complete
GROUP BY 1, 2, 3
