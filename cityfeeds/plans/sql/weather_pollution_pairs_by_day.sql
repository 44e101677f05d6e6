-- Rows the hourly weather-pollution join yields per city and UTC day, counted from the join itself.
WITH w AS (
  SELECT city, strptime(time, '%Y-%m-%dT%H:%M') AS time FROM weather_raw
), p AS (
  SELECT city, make_timestamp((timestamp - (timestamp % 3600 + 3600) % 3600 + 1800) * 1000000) AS time
  FROM pollution_raw
), pairs_day AS (
  SELECT w.city, CAST(w.time AS DATE) AS day, count(*) AS pairs
  FROM w JOIN p ON w.city = p.city AND w.time = p.time
  GROUP BY 1, 2
), matched AS (
  SELECT city, time FROM w INTERSECT SELECT city, time FROM p
), side_day AS (
  SELECT m.city, CAST(m.time AS DATE) AS day,
         (SELECT count(*) FROM w WHERE w.city = m.city AND w.time = m.time) AS m_rows,
         (SELECT count(*) FROM p WHERE p.city = m.city AND p.time = m.time) AS n_rows
  FROM matched m
)
SELECT s.city, s.day, CAST(sum(s.m_rows) AS BIGINT) AS weather_rows, CAST(sum(s.n_rows) AS BIGINT) AS samples,
       CAST(any_value(pd.pairs) AS BIGINT) AS pairs
FROM side_day s JOIN pairs_day pd ON s.city = pd.city AND s.day = pd.day
GROUP BY 1, 2
ORDER BY 1, 2
