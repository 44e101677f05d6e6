-- Rows and distinct cities of each landed feed per UTC day.
WITH landed AS (
  SELECT 'weather' AS feed, CAST(substr(time, 1, 10) AS DATE) AS day, city FROM weather_raw
  UNION ALL
  SELECT 'pollution', CAST(make_timestamp(timestamp * 1000000) AS DATE), city FROM pollution_raw
  UNION ALL
  SELECT 'incident', CAST(start AT TIME ZONE 'UTC' AS DATE), city FROM incidents_raw
)
SELECT feed, day, count(*) AS rows, count(DISTINCT city) AS cities
FROM landed
GROUP BY 1, 2
