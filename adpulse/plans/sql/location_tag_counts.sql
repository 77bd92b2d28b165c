-- Province and city tag emissions per tag.
WITH t AS (
  SELECT unnest([CASE WHEN coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ZP' || provincename END,
     CASE WHEN coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ZC' || cityname END]) AS tag
  FROM ad_log l 
)
SELECT tag, CAST(count(*) AS BIGINT) AS n FROM t WHERE tag IS NOT NULL GROUP BY tag
