-- Daily weather maxima per city and day, rounded to three decimals.
SELECT city, CAST(substr(time, 1, 10) AS DATE) AS day,
       CAST(round(CAST(max(temperature_2m) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_temperature_2m,
       max(relative_humidity_2m) AS max_relative_humidity_2m,
       CAST(round(CAST(max(rain) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_rain,
       CAST(round(CAST(max(snowfall) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_snowfall,
       CAST(round(CAST(max(wind_speed_10m) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_wind_speed_10m,
       max(wind_direction_10m) AS max_wind_direction_10m,
       CAST(round(CAST(max(soil_moisture_0_1cm) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_soil_moisture_0_1cm,
       max(weather_code) AS max_weather_code
FROM weather_raw
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
