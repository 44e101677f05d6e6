-- Daily weather means per city and day, rounded to three decimals.
SELECT city, CAST(substr(time, 1, 10) AS DATE) AS day,
       CAST(round(CAST(avg(temperature_2m) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_temperature_2m,
       CAST(round(CAST(avg(relative_humidity_2m) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_relative_humidity_2m,
       CAST(round(CAST(avg(rain) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_rain,
       CAST(round(CAST(avg(snowfall) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_snowfall,
       CAST(round(CAST(avg(wind_speed_10m) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_wind_speed_10m,
       CAST(round(CAST(avg(wind_direction_10m) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_wind_direction_10m,
       CAST(round(CAST(avg(soil_moisture_0_1cm) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_soil_moisture_0_1cm,
       CAST(round(CAST(avg(weather_code) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_weather_code
FROM weather_raw
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
