-- Runs of PM2.5 samples above 15, each at most three hours after the one before.
WITH samples AS (
  SELECT city, timestamp, max(pm2_5) AS value FROM pollution_raw WHERE pm2_5 IS NOT NULL GROUP BY city, timestamp
),
marked AS (
  SELECT *, CASE WHEN lag(value) OVER w > 15 AND timestamp - lag(timestamp) OVER w <= 10800 THEN 0 ELSE 1 END AS begins
  FROM samples WINDOW w AS (PARTITION BY city ORDER BY timestamp)
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY city ORDER BY timestamp) AS episode FROM marked WHERE value > 15
)
SELECT city, make_timestamp(min(timestamp) * 1000000) AS first_time, make_timestamp(max(timestamp) * 1000000) AS last_time,
       count(*) AS samples, max(value) AS max_pm2_5
FROM numbered GROUP BY city, episode
