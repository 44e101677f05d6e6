-- First twenty hourly pairs in a total order.
WITH w AS (
  SELECT city, strptime(time, '%Y-%m-%dT%H:%M') AS time,
         temperature_2m, relative_humidity_2m, rain, snowfall, wind_speed_10m,
         wind_direction_10m, soil_moisture_0_1cm, weather_code
  FROM weather_raw
), p AS (
  SELECT city, make_timestamp((timestamp - (timestamp % 3600 + 3600) % 3600 + 1800) * 1000000) AS time,
         timestamp, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
  FROM pollution_raw
)
SELECT w.city, w.time, temperature_2m, relative_humidity_2m, rain, snowfall, wind_speed_10m,
       wind_direction_10m, soil_moisture_0_1cm, weather_code,
       p.timestamp, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM w JOIN p ON w.city = p.city AND w.time = p.time
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 11 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST,
         6 NULLS FIRST, 7 NULLS FIRST, 8 NULLS FIRST, 9 NULLS FIRST, 10 NULLS FIRST, 12 NULLS FIRST,
         13 NULLS FIRST, 14 NULLS FIRST, 15 NULLS FIRST, 16 NULLS FIRST, 17 NULLS FIRST, 18 NULLS FIRST,
         19 NULLS FIRST, 20 NULLS FIRST
LIMIT 20
