-- Daily weather and pollution side by side per city and day of either feed.
WITH w AS (
  SELECT city, CAST(substr(time, 1, 10) AS DATE) AS day, count(*) AS n, avg(temperature_2m) AS t, sum(rain) AS r
  FROM weather_raw GROUP BY 1, 2
), p AS (
  SELECT city, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day, count(*) AS n, avg(pm2_5) AS pm, max(aqi) AS aqi
  FROM pollution_raw GROUP BY 1, 2
)
SELECT coalesce(w.city, p.city) AS city, coalesce(w.day, p.day) AS day,
       CAST(coalesce(w.n, 0) AS BIGINT) AS weather_rows, CAST(coalesce(p.n, 0) AS BIGINT) AS pollution_rows,
       CAST(round(CAST(w.t AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_temperature_2m, CAST(round(CAST(w.r AS DECIMAL(38,9)), 3) AS DOUBLE) AS sum_rain, CAST(round(CAST(p.pm AS DECIMAL(38,9)), 3) AS DOUBLE) AS avg_pm2_5, p.aqi AS max_aqi
FROM w FULL OUTER JOIN p ON w.city IS NOT DISTINCT FROM p.city AND w.day IS NOT DISTINCT FROM p.day
