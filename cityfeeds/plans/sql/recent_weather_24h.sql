-- Weather rows in the day before 2025-11-30 12:00 UTC.
SELECT * FROM (
  SELECT city, strptime(time, '%Y-%m-%dT%H:%M') AS time, CAST(substr(time, 1, 10) AS DATE) AS day,
         temperature_2m, relative_humidity_2m, rain, snowfall, wind_speed_10m,
         wind_direction_10m, soil_moisture_0_1cm, weather_code
  FROM weather_raw) AS w
WHERE time > TIMESTAMP '2025-11-29 12:00:00' AND time <= TIMESTAMP '2025-11-30 12:00:00'
