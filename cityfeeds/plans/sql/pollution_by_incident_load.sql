-- Mean pollution of all samples in a city's hours, by the number of incidents starting in the hour.
WITH survivors AS (
  SELECT id, iconCat, magnitudeOfDelay, start, "end", lon, lat, city FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY start ASC NULLS LAST, city ASC NULLS LAST, iconCat ASC NULLS LAST,
               magnitudeOfDelay ASC NULLS LAST, "end" ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST) AS rn
    FROM incidents_raw) AS ranked
  WHERE rn = 1
), samples AS (
  SELECT *, date_trunc('hour', make_timestamp(timestamp * 1000000)) AS hour FROM pollution_raw
), loads AS (
  SELECT h.city, h.hour, count(s.start) AS incidents
  FROM (SELECT DISTINCT city, hour FROM samples) h
  LEFT JOIN survivors s ON s.city = h.city AND h.hour = date_trunc('hour', CAST(start AT TIME ZONE 'UTC' AS TIMESTAMP))
  GROUP BY 1, 2
)
SELECT city, incidents, count(DISTINCT hour) AS hours, avg(no2) AS avg_no2, avg(co) AS avg_co,
       avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10
FROM samples JOIN loads USING (city, hour)
GROUP BY 1, 2
