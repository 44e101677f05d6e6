-- Daily weather means of two measures for days whose midnight lies in an instant range.
SELECT city, CAST(substr(time, 1, 10) AS DATE) AS day,
       CAST(round(CAST(avg(temperature_2m) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_temperature_2m,
       CAST(round(CAST(avg(soil_moisture_0_1cm) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_soil_moisture_0_1cm
FROM weather_raw
WHERE CAST(CAST(substr(time, 1, 10) AS DATE) AS TIMESTAMP) BETWEEN TIMESTAMP '2025-10-01 08:30:00' AND TIMESTAMP '2025-10-04 00:00:00'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
