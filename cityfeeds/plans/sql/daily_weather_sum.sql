-- Daily weather sums per city and day, rounded to three decimals.
SELECT city, CAST(substr(time, 1, 10) AS DATE) AS day,
       CAST(round(CAST(sum(temperature_2m) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_temperature_2m,
       CAST(sum(relative_humidity_2m) AS BIGINT) AS sum_relative_humidity_2m,
       CAST(round(CAST(sum(rain) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_rain,
       CAST(round(CAST(sum(snowfall) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_snowfall,
       CAST(round(CAST(sum(wind_speed_10m) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_wind_speed_10m,
       CAST(round(CAST(sum(soil_moisture_0_1cm) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_soil_moisture_0_1cm
FROM weather_raw
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
