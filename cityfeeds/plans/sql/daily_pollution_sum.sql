-- Daily pollution sums per city and UTC day, rounded to three decimals.
SELECT city, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day,
       CAST(sum(aqi) AS BIGINT) AS sum_aqi,
       CAST(round(CAST(sum(co) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_co,
       CAST(round(CAST(sum(no) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_no,
       CAST(round(CAST(sum(no2) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_no2,
       CAST(round(CAST(sum(o3) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_o3,
       CAST(round(CAST(sum(so2) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_so2,
       CAST(round(CAST(sum(pm2_5) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_pm2_5,
       CAST(round(CAST(sum(pm10) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_pm10,
       CAST(round(CAST(sum(nh3) AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_nh3
FROM pollution_raw
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
