-- The daily store after writing each user's 'tag,weight;...' string (tags in code-point
-- order) under 2026-11-07; stored rows of other users or days are kept.
WITH cells AS (
  WITH keyed AS (
    SELECT l.*, r.appname AS registry_name, coalesce(list_filter([
      CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM: ' || imei END,
      CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC: ' || mac END,
      CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD: ' || openudid END,
      CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AD: ' || androidid END,
      CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID: ' || idfa END,
      CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMM: ' || imeimd5 END,
      CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCM: ' || macmd5 END,
      CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODM: ' || openudidmd5 END,
      CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ADM: ' || androididmd5 END,
      CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDM: ' || idfamd5 END,
      CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMS: ' || imeisha1 END,
      CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCS: ' || macsha1 END,
      CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODS: ' || openudidsha1 END,
      CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ADS: ' || androididsha1 END,
      CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDS: ' || idfasha1 END
    ], lambda x: x IS NOT NULL)[1], 'other') AS user_key
    FROM ad_log l LEFT JOIN app_registry r ON l.appid = r.appid
    WHERE coalesce(imei <> '', false) OR coalesce(mac <> '', false) OR coalesce(openudid <> '', false) OR coalesce(androidid <> '', false) OR coalesce(idfa <> '', false) OR coalesce(imeimd5 <> '', false) OR coalesce(macmd5 <> '', false) OR coalesce(openudidmd5 <> '', false) OR coalesce(androididmd5 <> '', false) OR coalesce(idfamd5 <> '', false) OR coalesce(imeisha1 <> '', false) OR coalesce(macsha1 <> '', false) OR coalesce(openudidsha1 <> '', false) OR coalesce(androididsha1 <> '', false) OR coalesce(idfasha1 <> '', false)
  ), plain AS (
    SELECT user_key, unnest(list_concat([CASE WHEN adspacetype >= 1 AND adspacetype < 10 THEN 'LC0' || CAST(adspacetype AS VARCHAR)
            WHEN adspacetype >= 10 THEN 'LC' || CAST(adspacetype AS VARCHAR) END,
       CASE WHEN coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'LN' || adspacetypename END], [CASE WHEN coalesce(regexp_matches(appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'APP' || appname
            WHEN coalesce(regexp_matches(appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN CASE WHEN coalesce(regexp_matches(registry_name, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'APP' || registry_name ELSE 'APP其他' END END], [CASE WHEN adplatformproviderid IS NOT NULL THEN 'CN' || CAST(adplatformproviderid AS VARCHAR) END], [CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END,
       CASE WHEN networkmannername = 'Wifi' THEN 'D00020001' WHEN networkmannername = '4G' THEN 'D00020002'
            WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G' THEN 'D00020004' ELSE 'D00020005' END,
       CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002'
            WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END], [CASE WHEN coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ZP' || provincename END,
       CASE WHEN coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ZC' || cityname END])) AS tag FROM keyed
  ), words AS (
    SELECT user_key, unnest(string_split(keywords, '|')) AS w FROM keyed WHERE keywords IS NOT NULL
  ), t AS (
    SELECT user_key, tag FROM plain WHERE tag IS NOT NULL
    UNION ALL
    SELECT user_key, 'K' || w FROM words
    WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
  )
  SELECT user_key, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY user_key, tag
), fresh AS (
  SELECT user_key, '2026-11-07' AS day, string_agg(tag || ',' || CAST(weight AS VARCHAR), ';' ORDER BY tag) AS tags
  FROM cells
  GROUP BY user_key
)
SELECT user_key, day, tags FROM fresh
UNION ALL
SELECT DISTINCT s.user_key, s.day, s.tags
FROM daily_store s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.user_key = s.user_key AND f.day = s.day)
