-- Means over all samples of a city in the 24 hours up to each sample time.
SELECT t.city, t.timestamp, count(*) AS samples,
       avg(p.pm10) AS avg_pm10, avg(p.pm2_5) AS avg_pm2_5, avg(p.co) AS avg_co, avg(p.aqi) AS avg_aqi
FROM (SELECT DISTINCT city, timestamp FROM pollution_raw) AS t
JOIN pollution_raw AS p ON p.city = t.city AND p.timestamp <= t.timestamp AND p.timestamp > t.timestamp - 86400
GROUP BY t.city, t.timestamp
