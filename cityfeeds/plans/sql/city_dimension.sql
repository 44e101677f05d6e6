-- Configured cities with the centre-inside-box check.
SELECT city_id, city, lat, lon, minLat, minLon, maxLat, maxLon,
       coalesce(lat BETWEEN minLat AND maxLat AND lon BETWEEN minLon AND maxLon, false) AS centre_inside
FROM city_areas
