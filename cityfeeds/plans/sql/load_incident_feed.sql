-- Incident records with their category label.
SELECT id, iconCat,
       CASE iconCat WHEN 0 THEN 'unknown' WHEN 1 THEN 'Accident' WHEN 2 THEN 'Fog'
            WHEN 3 THEN 'Dangerous Conditions' WHEN 4 THEN 'Rain' WHEN 5 THEN 'Ice' WHEN 6 THEN 'Jam'
            WHEN 7 THEN 'Lane Closed' WHEN 8 THEN 'Road Closed' WHEN 9 THEN 'Road Works' WHEN 10 THEN 'Wind'
            WHEN 11 THEN 'Flooding' WHEN 14 THEN 'Broken Down Vehicle' ELSE CAST(iconCat AS VARCHAR) END AS category,
       magnitudeOfDelay,
       CAST(start AT TIME ZONE 'UTC' AS TIMESTAMP) AS start,
       CAST("end" AT TIME ZONE 'UTC' AS TIMESTAMP) AS "end",
       lon, lat, city
FROM incidents_raw
