-- Pollution samples in the day before 2025-11-30 12:00 UTC.
SELECT city, timestamp, make_timestamp(timestamp * 1000000) AS sample_time,
       aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM pollution_raw
WHERE make_timestamp(timestamp * 1000000) > TIMESTAMP '2025-11-29 12:00:00'
  AND make_timestamp(timestamp * 1000000) <= TIMESTAMP '2025-11-30 12:00:00'
