-- Accepted incident messages as records, without the delivery offset.
WITH m AS (
  SELECT msg_seq, received_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN CAST(payload AS JSON) END AS j
  FROM incident_messages
), g AS (
  SELECT *, json_extract(j, '$."geometry.coordinates"') AS c FROM m
), p AS (
  SELECT *,
         CASE WHEN json_type(c) = 'ARRAY' AND json_array_length(c) >= 2
                   AND json_type(c, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND json_type(c, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN c
              WHEN json_type(c) = 'ARRAY' AND json_array_length(c) >= 1 AND json_type(c, '$[0]') = 'ARRAY'
                   THEN json_extract(c, '$[' || CAST(json_array_length(c) // 2 AS VARCHAR) || ']')
         END AS v
  FROM g
), records AS (
  SELECT msg_seq, received_at,
         json_extract_string(j, '$."properties.id"') AS id,
         CAST(json_extract_string(j, '$."properties.iconCategory"') AS INTEGER) AS iconCat,
         CAST(json_extract_string(j, '$."properties.magnitudeOfDelay"') AS INTEGER) AS magnitudeOfDelay,
         CAST(CAST(json_extract_string(j, '$."properties.startTime"') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS start,
         CAST(CAST(json_extract_string(j, '$."properties.endTime"') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS "end",
         CAST(json_extract_string(v, '$[0]') AS DOUBLE) AS lon,
         CAST(json_extract_string(v, '$[1]') AS DOUBLE) AS lat,
         json_extract_string(j, '$."city"') AS city
  FROM p
  WHERE j IS NOT NULL
    AND list_has_all(json_keys(j), ['properties.id', 'properties.iconCategory', 'properties.magnitudeOfDelay',
                                    'properties.startTime', 'properties.endTime', 'geometry.coordinates', 'city'])
    AND json_type(v) = 'ARRAY' AND json_array_length(v) >= 2
    AND json_type(v, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(v, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT id, iconCat, magnitudeOfDelay, start, "end", lon, lat, city FROM records
