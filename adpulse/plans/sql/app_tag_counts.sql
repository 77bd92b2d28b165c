-- App tag emissions per tag, blank names filled from the registry.
WITH t AS (
  SELECT unnest([CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'APP' || l.appname
          WHEN coalesce(regexp_matches(l.appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN CASE WHEN coalesce(regexp_matches(r.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'APP' || r.appname ELSE 'APP其他' END END]) AS tag
  FROM ad_log l LEFT JOIN app_registry r ON l.appid = r.appid
)
SELECT tag, CAST(count(*) AS BIGINT) AS n FROM t WHERE tag IS NOT NULL GROUP BY tag
