-- POIs of usable responses per businessarea: a string as is, an empty array as '[]'.
WITH docs AS (
  SELECT resp_id, lon, lat, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM geo_responses
), typed AS (
  SELECT resp_id, lon, lat, doc,
         json_type(doc) AS doc_type,
         json_type(doc, '$.status') AS status_type,
         json_extract_string(doc, '$.status') AS status_text,
         json_type(doc, '$.regeocode') AS regeo_type,
         json_extract(doc, '$.regeocode') AS regeo
  FROM docs
), usable AS (
  SELECT resp_id, lon, lat, doc
  FROM typed
  WHERE doc_type = 'OBJECT'
    AND ((status_type IN ('BIGINT', 'UBIGINT') AND status_text NOT IN ('0', '-0'))
         OR (status_type = 'VARCHAR' AND regexp_full_match(status_text, '[0-9]+') AND NOT regexp_full_match(status_text, '0+')))
    AND regeo_type = 'OBJECT'
    AND len(json_keys(regeo)) > 0
), pois AS (
  SELECT unnest(CASE WHEN json_type(doc, '$.regeocode.pois') = 'ARRAY'
                     THEN json_extract(doc, '$.regeocode.pois[*]') END) AS p
  FROM usable
), objects AS (
  SELECT p FROM pois WHERE json_type(p) = 'OBJECT'
)
SELECT businessarea, CAST(count(*) AS BIGINT) AS n
FROM (
  SELECT CASE WHEN json_type(p, '$.businessarea') = 'VARCHAR' THEN json_extract_string(p, '$.businessarea')
              WHEN json_type(p, '$.businessarea') = 'ARRAY' AND json_array_length(p, '$.businessarea') = 0 THEN '[]'
         END AS businessarea
  FROM objects
) AS a
WHERE businessarea IS NOT NULL
GROUP BY businessarea
