-- Incidents running in each city right after every start or end.
WITH survivors AS (
  SELECT id, iconCat, start, "end", city FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY start ASC NULLS LAST, city ASC NULLS LAST, iconCat ASC NULLS LAST,
               magnitudeOfDelay ASC NULLS LAST, "end" ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST) AS rn
    FROM incidents_raw) AS ranked
  WHERE rn = 1
),
kept AS (SELECT * FROM survivors WHERE start IS NOT NULL AND ("end" IS NULL OR "end" > start)),
changes AS (
  SELECT city, start AS time, 1 AS s, 0 AS e, CASE WHEN "end" IS NULL THEN 1 ELSE 0 END AS o FROM kept
  UNION ALL
  SELECT city, "end", 0, 1, 0 FROM kept WHERE "end" IS NOT NULL
),
moments AS (SELECT city, time, sum(s) AS s, sum(e) AS e, sum(o) AS o FROM changes GROUP BY city, time)
SELECT city, CAST(time AT TIME ZONE 'UTC' AS TIMESTAMP) AS time, CAST(s AS BIGINT) AS started, CAST(e AS BIGINT) AS ended,
       CAST(sum(s - e) OVER w AS BIGINT) AS running, CAST(sum(o) OVER w AS BIGINT) AS open_ended
FROM moments
WINDOW w AS (PARTITION BY city ORDER BY time)
