-- Daily pollution maxima per city and UTC day, rounded to three decimals.
SELECT city, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day,
       max(aqi) AS max_aqi,
       CAST(round(CAST(max(co) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_co,
       CAST(round(CAST(max(no) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_no,
       CAST(round(CAST(max(no2) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_no2,
       CAST(round(CAST(max(o3) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_o3,
       CAST(round(CAST(max(so2) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_so2,
       CAST(round(CAST(max(pm2_5) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_pm2_5,
       CAST(round(CAST(max(pm10) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_pm10,
       CAST(round(CAST(max(nh3) AS DECIMAL(38,9)), 3) AS DOUBLE) AS max_nh3
FROM pollution_raw
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
