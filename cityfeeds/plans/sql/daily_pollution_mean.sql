-- Daily pollution means per city and UTC day, rounded to three decimals.
SELECT city, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day,
       CAST(round(CAST(avg(aqi) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_aqi,
       CAST(round(CAST(avg(co) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_co,
       CAST(round(CAST(avg(no) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_no,
       CAST(round(CAST(avg(no2) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_no2,
       CAST(round(CAST(avg(o3) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_o3,
       CAST(round(CAST(avg(so2) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_so2,
       CAST(round(CAST(avg(pm2_5) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_pm2_5,
       CAST(round(CAST(avg(pm10) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_pm10,
       CAST(round(CAST(avg(nh3) AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_nh3
FROM pollution_raw
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
