-- The business-area cache after refresh: cells of ad-log rows whose entry is missing or
-- empty take the names (document order, joined by ',') of the usable response in the cell
-- with the smallest (lon, lat), then resp_id, among those naming an area; other entries stay.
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
), cells AS (
  SELECT CASE WHEN lon BETWEEN 73.0 AND 135.0 AND lat BETWEEN 3.0 AND 54.0 THEN
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((x >> 19) & 1)) << 4) | ((((y >> 19) & 1)) << 3) | ((((x >> 18) & 1)) << 2) | ((((y >> 18) & 1)) << 1) | ((((x >> 17) & 1)) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((y >> 17) & 1)) << 4) | ((((x >> 16) & 1)) << 3) | ((((y >> 16) & 1)) << 2) | ((((x >> 15) & 1)) << 1) | ((((y >> 15) & 1)) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((x >> 14) & 1)) << 4) | ((((y >> 14) & 1)) << 3) | ((((x >> 13) & 1)) << 2) | ((((y >> 13) & 1)) << 1) | ((((x >> 12) & 1)) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((y >> 12) & 1)) << 4) | ((((x >> 11) & 1)) << 3) | ((((y >> 11) & 1)) << 2) | ((((x >> 10) & 1)) << 1) | ((((y >> 10) & 1)) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((x >> 9) & 1)) << 4) | ((((y >> 9) & 1)) << 3) | ((((x >> 8) & 1)) << 2) | ((((y >> 8) & 1)) << 1) | ((((x >> 7) & 1)) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((y >> 7) & 1)) << 4) | ((((x >> 6) & 1)) << 3) | ((((y >> 6) & 1)) << 2) | ((((x >> 5) & 1)) << 1) | ((((y >> 5) & 1)) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((x >> 4) & 1)) << 4) | ((((y >> 4) & 1)) << 3) | ((((x >> 3) & 1)) << 2) | ((((y >> 3) & 1)) << 1) | ((((x >> 2) & 1)) << 0)) AS INTEGER) + 1, 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((y >> 2) & 1)) << 4) | ((((x >> 1) & 1)) << 3) | ((((y >> 1) & 1)) << 2) | ((((x >> 0) & 1)) << 1) | ((((y >> 0) & 1)) << 0)) AS INTEGER) + 1, 1)
  END AS geohash
  FROM (
    SELECT lon, lat,
      CAST(least(greatest(floor((lon - (-180.0)) / 360.0 * 1048576.0), 0), 1048575) AS BIGINT) AS x,
      CAST(least(greatest(floor((lat - (-90.0)) / 180.0 * 1048576.0), 0), 1048575) AS BIGINT) AS y
    FROM (SELECT coalesce(CASE WHEN regexp_full_match(long, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lon, coalesce(CASE WHEN regexp_full_match(lat, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lat FROM ad_log) AS parsed
  ) AS scaled
), named AS (
  SELECT resp_id, lon, lat,
         list_transform(
           list_filter(
             CASE WHEN json_type(doc, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
                  THEN json_extract(doc, '$.regeocode.addressComponent.businessAreas[*]') ELSE [] END,
             lambda e: json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'),
           lambda e: json_extract_string(e, '$.name')) AS names
  FROM usable
), candidates AS (
  SELECT resp_id, lon, lat, array_to_string(names, ',') AS areas,
      substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((x >> 19) & 1)) << 4) | ((((y >> 19) & 1)) << 3) | ((((x >> 18) & 1)) << 2) | ((((y >> 18) & 1)) << 1) | ((((x >> 17) & 1)) << 0)) AS INTEGER) + 1, 1) ||
      substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((y >> 17) & 1)) << 4) | ((((x >> 16) & 1)) << 3) | ((((y >> 16) & 1)) << 2) | ((((x >> 15) & 1)) << 1) | ((((y >> 15) & 1)) << 0)) AS INTEGER) + 1, 1) ||
      substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((x >> 14) & 1)) << 4) | ((((y >> 14) & 1)) << 3) | ((((x >> 13) & 1)) << 2) | ((((y >> 13) & 1)) << 1) | ((((x >> 12) & 1)) << 0)) AS INTEGER) + 1, 1) ||
      substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((y >> 12) & 1)) << 4) | ((((x >> 11) & 1)) << 3) | ((((y >> 11) & 1)) << 2) | ((((x >> 10) & 1)) << 1) | ((((y >> 10) & 1)) << 0)) AS INTEGER) + 1, 1) ||
      substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((x >> 9) & 1)) << 4) | ((((y >> 9) & 1)) << 3) | ((((x >> 8) & 1)) << 2) | ((((y >> 8) & 1)) << 1) | ((((x >> 7) & 1)) << 0)) AS INTEGER) + 1, 1) ||
      substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((y >> 7) & 1)) << 4) | ((((x >> 6) & 1)) << 3) | ((((y >> 6) & 1)) << 2) | ((((x >> 5) & 1)) << 1) | ((((y >> 5) & 1)) << 0)) AS INTEGER) + 1, 1) ||
      substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((x >> 4) & 1)) << 4) | ((((y >> 4) & 1)) << 3) | ((((x >> 3) & 1)) << 2) | ((((y >> 3) & 1)) << 1) | ((((x >> 2) & 1)) << 0)) AS INTEGER) + 1, 1) ||
      substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((((y >> 2) & 1)) << 4) | ((((x >> 1) & 1)) << 3) | ((((y >> 1) & 1)) << 2) | ((((x >> 0) & 1)) << 1) | ((((y >> 0) & 1)) << 0)) AS INTEGER) + 1, 1) AS geohash
  FROM (
    SELECT *, CAST(least(greatest(floor((lon - (-180.0)) / 360.0 * 1048576.0), 0), 1048575) AS BIGINT) AS x,
              CAST(least(greatest(floor((lat - (-90.0)) / 180.0 * 1048576.0), 0), 1048575) AS BIGINT) AS y
    FROM named
    WHERE len(names) > 0
  ) AS scaled
), best AS (
  SELECT geohash, arg_min(areas, (lon, lat, resp_id)) AS areas FROM candidates GROUP BY geohash
), eligible AS (
  SELECT DISTINCT geohash FROM cells
  WHERE geohash IS NOT NULL
    AND geohash NOT IN (SELECT geohash FROM area_cache WHERE areas <> '')
), fresh AS (
  SELECT b.geohash, b.areas FROM best b JOIN eligible e ON e.geohash = b.geohash
)
SELECT geohash, areas FROM fresh
UNION ALL
SELECT geohash, areas FROM area_cache WHERE geohash NOT IN (SELECT geohash FROM fresh)
