-- The stream-stream join's pairs equal the batch hourly join.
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
