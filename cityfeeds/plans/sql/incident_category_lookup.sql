-- Reports per raw category code with the strict label (unknown codes give NULL).
SELECT iconCat,
       CASE iconCat WHEN 0 THEN 'unknown' WHEN 1 THEN 'Accident' WHEN 2 THEN 'Fog' WHEN 3 THEN 'Dangerous Conditions' WHEN 4 THEN 'Rain' WHEN 5 THEN 'Ice' WHEN 6 THEN 'Jam' WHEN 7 THEN 'Lane Closed' WHEN 8 THEN 'Road Closed' WHEN 9 THEN 'Road Works' WHEN 10 THEN 'Wind' WHEN 11 THEN 'Flooding' WHEN 14 THEN 'Broken Down Vehicle' END AS label,
       CAST(count(*) AS BIGINT) AS reports
FROM incidents_raw
GROUP BY 1
