-- Incident rows paired with every city box containing the point (edges inclusive).
SELECT i.id, CAST(i.start AT TIME ZONE 'UTC' AS TIMESTAMP) AS start, i.lon, i.lat, i.city AS tagged_city,
       c.city_id AS box_city_id, c.city AS box_city
FROM incidents_raw i JOIN city_areas c
  ON i.lat BETWEEN c.minLat AND c.maxLat AND i.lon BETWEEN c.minLon AND c.maxLon
