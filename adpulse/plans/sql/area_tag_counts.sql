-- Business-area tags: each row's cell (lenient coordinates, 8-character geohash inside
-- the service area) gives one tag per non-empty name of its cache entry.
WITH cells AS (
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
), tags AS (
  SELECT unnest(string_split(a.areas, ',')) AS tag
  FROM cells c JOIN area_cache a ON a.geohash = c.geohash
)
SELECT tag, CAST(count(*) AS BIGINT) AS n
FROM tags
WHERE tag <> ''
GROUP BY tag
