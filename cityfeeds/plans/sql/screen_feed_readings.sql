-- Readings outside the possible range of their measure.
SELECT 'weather' AS feed, city, strptime(time, '%Y-%m-%dT%H:%M') AS time, 'temperature_2m' AS measure, CAST(temperature_2m AS DOUBLE) AS value FROM weather_raw WHERE temperature_2m < -90 OR temperature_2m > 57 OR NOT isfinite(temperature_2m)
UNION ALL SELECT 'weather' AS feed, city, strptime(time, '%Y-%m-%dT%H:%M') AS time, 'relative_humidity_2m' AS measure, CAST(relative_humidity_2m AS DOUBLE) AS value FROM weather_raw WHERE relative_humidity_2m < 0 OR relative_humidity_2m > 100
UNION ALL SELECT 'weather' AS feed, city, strptime(time, '%Y-%m-%dT%H:%M') AS time, 'rain' AS measure, CAST(rain AS DOUBLE) AS value FROM weather_raw WHERE rain < 0 OR NOT isfinite(rain)
UNION ALL SELECT 'weather' AS feed, city, strptime(time, '%Y-%m-%dT%H:%M') AS time, 'snowfall' AS measure, CAST(snowfall AS DOUBLE) AS value FROM weather_raw WHERE snowfall < 0 OR NOT isfinite(snowfall)
UNION ALL SELECT 'weather' AS feed, city, strptime(time, '%Y-%m-%dT%H:%M') AS time, 'wind_speed_10m' AS measure, CAST(wind_speed_10m AS DOUBLE) AS value FROM weather_raw WHERE wind_speed_10m < 0 OR NOT isfinite(wind_speed_10m)
UNION ALL SELECT 'weather' AS feed, city, strptime(time, '%Y-%m-%dT%H:%M') AS time, 'wind_direction_10m' AS measure, CAST(wind_direction_10m AS DOUBLE) AS value FROM weather_raw WHERE wind_direction_10m < 0 OR wind_direction_10m > 360
UNION ALL SELECT 'weather' AS feed, city, strptime(time, '%Y-%m-%dT%H:%M') AS time, 'soil_moisture_0_1cm' AS measure, CAST(soil_moisture_0_1cm AS DOUBLE) AS value FROM weather_raw WHERE soil_moisture_0_1cm < 0 OR soil_moisture_0_1cm > 1 OR NOT isfinite(soil_moisture_0_1cm)
UNION ALL SELECT 'weather' AS feed, city, strptime(time, '%Y-%m-%dT%H:%M') AS time, 'weather_code' AS measure, CAST(weather_code AS DOUBLE) AS value FROM weather_raw WHERE weather_code < 0 OR weather_code > 99
UNION ALL SELECT 'pollution' AS feed, city, make_timestamp(timestamp * 1000000) AS time, 'aqi' AS measure, CAST(aqi AS DOUBLE) AS value FROM pollution_raw WHERE aqi < 1 OR aqi > 5
UNION ALL SELECT 'pollution' AS feed, city, make_timestamp(timestamp * 1000000) AS time, 'co' AS measure, CAST(co AS DOUBLE) AS value FROM pollution_raw WHERE co < 0 OR NOT isfinite(co)
UNION ALL SELECT 'pollution' AS feed, city, make_timestamp(timestamp * 1000000) AS time, 'no' AS measure, CAST(no AS DOUBLE) AS value FROM pollution_raw WHERE no < 0 OR NOT isfinite(no)
UNION ALL SELECT 'pollution' AS feed, city, make_timestamp(timestamp * 1000000) AS time, 'no2' AS measure, CAST(no2 AS DOUBLE) AS value FROM pollution_raw WHERE no2 < 0 OR NOT isfinite(no2)
UNION ALL SELECT 'pollution' AS feed, city, make_timestamp(timestamp * 1000000) AS time, 'o3' AS measure, CAST(o3 AS DOUBLE) AS value FROM pollution_raw WHERE o3 < 0 OR NOT isfinite(o3)
UNION ALL SELECT 'pollution' AS feed, city, make_timestamp(timestamp * 1000000) AS time, 'so2' AS measure, CAST(so2 AS DOUBLE) AS value FROM pollution_raw WHERE so2 < 0 OR NOT isfinite(so2)
UNION ALL SELECT 'pollution' AS feed, city, make_timestamp(timestamp * 1000000) AS time, 'pm2_5' AS measure, CAST(pm2_5 AS DOUBLE) AS value FROM pollution_raw WHERE pm2_5 < 0 OR NOT isfinite(pm2_5)
UNION ALL SELECT 'pollution' AS feed, city, make_timestamp(timestamp * 1000000) AS time, 'pm10' AS measure, CAST(pm10 AS DOUBLE) AS value FROM pollution_raw WHERE pm10 < 0 OR NOT isfinite(pm10)
UNION ALL SELECT 'pollution' AS feed, city, make_timestamp(timestamp * 1000000) AS time, 'nh3' AS measure, CAST(nh3 AS DOUBLE) AS value FROM pollution_raw WHERE nh3 < 0 OR NOT isfinite(nh3)
