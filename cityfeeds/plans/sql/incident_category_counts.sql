-- Surviving incidents per city and category label.
WITH survivors AS (
  SELECT id, iconCat, magnitudeOfDelay, start, "end", lon, lat, city FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY start ASC NULLS LAST, city ASC NULLS LAST, iconCat ASC NULLS LAST,
               magnitudeOfDelay ASC NULLS LAST, "end" ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST) AS rn
    FROM incidents_raw) AS ranked
  WHERE rn = 1
)
SELECT city, CASE iconCat WHEN 0 THEN 'unknown' WHEN 1 THEN 'Accident' WHEN 2 THEN 'Fog' WHEN 3 THEN 'Dangerous Conditions' WHEN 4 THEN 'Rain' WHEN 5 THEN 'Ice' WHEN 6 THEN 'Jam' WHEN 7 THEN 'Lane Closed' WHEN 8 THEN 'Road Closed' WHEN 9 THEN 'Road Works' WHEN 10 THEN 'Wind' WHEN 11 THEN 'Flooding' WHEN 14 THEN 'Broken Down Vehicle' ELSE CAST(iconCat AS VARCHAR) END AS category, CAST(count(*) AS BIGINT) AS count
FROM survivors
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
