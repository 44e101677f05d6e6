-- Weather coverage of each configured city.
WITH w AS (
  SELECT city, strptime(time, '%Y-%m-%dT%H:%M') AS t FROM weather_raw
), agg AS (
  SELECT city, count(*) AS n, count(DISTINCT t) AS slots,
         count(DISTINCT t) FILTER (WHERE minute(t) = 30) AS hp,
         min(t) AS first_time, max(t) AS last_time
  FROM w GROUP BY city
)
SELECT c.city_id, c.city, CAST(coalesce(a.n, 0) AS BIGINT) AS rows, CAST(coalesce(a.slots, 0) AS BIGINT) AS slots,
       CAST(coalesce(a.hp, 0) AS BIGINT) AS half_past_slots, a.first_time, a.last_time
FROM city_areas c LEFT JOIN agg a ON c.city = a.city
