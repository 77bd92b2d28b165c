-- Ad-slot tag emissions per tag.
WITH t AS (
  SELECT unnest([CASE WHEN adspacetype >= 1 AND adspacetype < 10 THEN 'LC0' || CAST(adspacetype AS VARCHAR)
          WHEN adspacetype >= 10 THEN 'LC' || CAST(adspacetype AS VARCHAR) END,
     CASE WHEN coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'LN' || adspacetypename END]) AS tag
  FROM ad_log l 
)
SELECT tag, CAST(count(*) AS BIGINT) AS n FROM t WHERE tag IS NOT NULL GROUP BY tag
