-- Rows, distinct rows and exact repeats of each landed feed.
SELECT 'weather_raw' AS feed, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM weather_raw) AS d) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_raw) AS d) AS BIGINT) AS repeated_rows
FROM weather_raw
UNION ALL
SELECT 'pollution_raw' AS feed, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM pollution_raw) AS d) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pollution_raw) AS d) AS BIGINT) AS repeated_rows
FROM pollution_raw
UNION ALL
SELECT 'incidents_raw' AS feed, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM incidents_raw) AS d) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents_raw) AS d) AS BIGINT) AS repeated_rows
FROM incidents_raw
UNION ALL
SELECT 'incident_messages' AS feed, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM incident_messages) AS d) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incident_messages) AS d) AS BIGINT) AS repeated_rows
FROM incident_messages
