-- Business-area names per usable response: object elements of businessAreas with a
-- string name, split on ',' with empty pieces dropped, counted per response.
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
), elements AS (
  SELECT resp_id, unnest(CASE WHEN json_type(doc, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
                              THEN json_extract(doc, '$.regeocode.addressComponent.businessAreas[*]') END) AS e
  FROM usable
), names AS (
  SELECT resp_id, json_extract_string(e, '$.name') AS name
  FROM elements
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'
), pieces AS (
  SELECT resp_id, unnest(string_split(name, ',')) AS area FROM names
)
SELECT resp_id, area, CAST(count(*) AS BIGINT) AS n
FROM pieces
WHERE area <> ''
GROUP BY resp_id, area
