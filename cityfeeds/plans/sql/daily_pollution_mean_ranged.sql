-- Daily pollution means of four measures for one city and days whose midnight lies in an instant range.
SELECT city, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day,
       CAST(round(CAST(avg(pm10) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_pm10,
       CAST(round(CAST(avg(pm2_5) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_pm2_5,
       CAST(round(CAST(avg(co) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_co,
       CAST(round(CAST(avg(aqi) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_aqi
FROM pollution_raw
WHERE city IN ('Halvarden')
  AND CAST(CAST(make_timestamp(timestamp * 1000000) AS DATE) AS TIMESTAMP) BETWEEN TIMESTAMP '2025-10-01 08:30:00' AND TIMESTAMP '2025-10-04 00:00:00'
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
