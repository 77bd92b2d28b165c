-- Usable geocoder responses: a JSON object whose status is a non-zero integer or a
-- string of digits that is not all zeros, and whose regeocode is a non-empty object.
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
)
SELECT resp_id, lon, lat FROM usable
