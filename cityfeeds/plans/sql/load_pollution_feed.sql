-- Pollution with sample time, half-past anchor and UTC day.
SELECT city, timestamp,
       make_timestamp(timestamp * 1000000) AS sample_time,
       make_timestamp((timestamp - (timestamp % 3600 + 3600) % 3600 + 1800) * 1000000) AS anchor,
       CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day,
       aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM pollution_raw
