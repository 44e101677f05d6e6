-- Weather rows with their day, doubles rounded, unaggregated.
SELECT city, CAST(substr(time, 1, 10) AS DATE) AS day, strptime(time, '%Y-%m-%dT%H:%M') AS time,
       CAST(round(CAST(temperature_2m AS DECIMAL(38,9)), 3) AS DOUBLE) AS temperature_2m,
       relative_humidity_2m,
       CAST(round(CAST(rain AS DECIMAL(38,9)), 3) AS DOUBLE) AS rain,
       CAST(round(CAST(snowfall AS DECIMAL(38,9)), 3) AS DOUBLE) AS snowfall,
       CAST(round(CAST(wind_speed_10m AS DECIMAL(38,9)), 3) AS DOUBLE) AS wind_speed_10m,
       wind_direction_10m,
       CAST(round(CAST(soil_moisture_0_1cm AS DECIMAL(38,9)), 3) AS DOUBLE) AS soil_moisture_0_1cm,
       weather_code
FROM weather_raw
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
