-- Surviving incidents of each category per observed hour of each weather code.
WITH survivors AS (
  SELECT id, iconCat, magnitudeOfDelay, start, "end", lon, lat, city FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY start ASC NULLS LAST, city ASC NULLS LAST, iconCat ASC NULLS LAST,
               magnitudeOfDelay ASC NULLS LAST, "end" ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST) AS rn
    FROM incidents_raw) AS ranked
  WHERE rn = 1
), observed AS (
  SELECT DISTINCT city, date_trunc('hour', strptime(time, '%Y-%m-%dT%H:%M')) AS hour, weather_code
  FROM weather_raw
  WHERE weather_code IS NOT NULL AND time LIKE '%:30'
), hours AS (
  SELECT weather_code, count(*) AS observed_hours FROM observed GROUP BY 1
), found AS (
  SELECT o.weather_code, CASE iconCat WHEN 0 THEN 'unknown' WHEN 1 THEN 'Accident' WHEN 2 THEN 'Fog' WHEN 3 THEN 'Dangerous Conditions' WHEN 4 THEN 'Rain' WHEN 5 THEN 'Ice' WHEN 6 THEN 'Jam' WHEN 7 THEN 'Lane Closed' WHEN 8 THEN 'Road Closed' WHEN 9 THEN 'Road Works' WHEN 10 THEN 'Wind' WHEN 11 THEN 'Flooding' WHEN 14 THEN 'Broken Down Vehicle' ELSE CAST(iconCat AS VARCHAR) END AS category, count(*) AS incidents
  FROM survivors s JOIN observed o ON s.city = o.city AND o.hour = date_trunc('hour', CAST(start AT TIME ZONE 'UTC' AS TIMESTAMP))
  GROUP BY 1, 2
)
SELECT weather_code, category, observed_hours, incidents, incidents / observed_hours AS rate
FROM found JOIN hours USING (weather_code)
