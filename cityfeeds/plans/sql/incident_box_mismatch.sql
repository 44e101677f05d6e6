-- Per tagged city: reports, and reports outside that city's own box.
SELECT i.city, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE NOT coalesce(i.lat BETWEEN c.minLat AND c.maxLat AND i.lon BETWEEN c.minLon AND c.maxLon, false)) AS BIGINT) AS outside_box
FROM incidents_raw i LEFT JOIN city_areas c ON i.city = c.city
GROUP BY 1
