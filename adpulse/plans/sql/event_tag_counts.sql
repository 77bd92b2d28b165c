-- Emissions per tag over the six event tag families.
WITH plain AS (
  SELECT unnest(list_concat([CASE WHEN adspacetype >= 1 AND adspacetype < 10 THEN 'LC0' || CAST(adspacetype AS VARCHAR)
          WHEN adspacetype >= 10 THEN 'LC' || CAST(adspacetype AS VARCHAR) END,
     CASE WHEN coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'LN' || adspacetypename END], [CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'APP' || l.appname
          WHEN coalesce(regexp_matches(l.appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN CASE WHEN coalesce(regexp_matches(r.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'APP' || r.appname ELSE 'APP其他' END END], [CASE WHEN adplatformproviderid IS NOT NULL THEN 'CN' || CAST(adplatformproviderid AS VARCHAR) END], [CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END,
     CASE WHEN networkmannername = 'Wifi' THEN 'D00020001' WHEN networkmannername = '4G' THEN 'D00020002'
          WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G' THEN 'D00020004' ELSE 'D00020005' END,
     CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002'
          WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END], [CASE WHEN coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ZP' || provincename END,
     CASE WHEN coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ZC' || cityname END])) AS tag FROM ad_log l LEFT JOIN app_registry r ON l.appid = r.appid
), words AS (
  SELECT unnest(string_split(keywords, '|')) AS w FROM ad_log WHERE keywords IS NOT NULL
), t AS (
  SELECT tag FROM plain WHERE tag IS NOT NULL
  UNION ALL
  SELECT 'K' || w FROM words
  WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
)
SELECT tag, CAST(count(*) AS BIGINT) AS n FROM t GROUP BY tag
