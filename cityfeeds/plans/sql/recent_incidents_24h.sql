-- Incident reports that started in the day before 2025-11-30 12:00 UTC.
SELECT id, iconCat, magnitudeOfDelay, CAST(start AT TIME ZONE 'UTC' AS TIMESTAMP) AS start,
       CAST("end" AT TIME ZONE 'UTC' AS TIMESTAMP) AS "end", lon, lat, city
FROM incidents_raw
WHERE start > TIMESTAMPTZ '2025-11-29 12:00:00+00' AND start <= TIMESTAMPTZ '2025-11-30 12:00:00+00'
