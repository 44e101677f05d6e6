-- Surviving incidents per city and UTC start hour.
WITH survivors AS (
  SELECT id, iconCat, magnitudeOfDelay, start, "end", lon, lat, city FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY start ASC NULLS LAST, city ASC NULLS LAST, iconCat ASC NULLS LAST,
               magnitudeOfDelay ASC NULLS LAST, "end" ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST) AS rn
    FROM incidents_raw) AS ranked
  WHERE rn = 1
)
SELECT city, date_trunc('hour', CAST(start AT TIME ZONE 'UTC' AS TIMESTAMP)) AS hour,
       CAST(count(*) AS BIGINT) AS incidents
FROM survivors
GROUP BY 1, 2
