-- One daily row per person under 2026-11-07: its 'tag,weight' items in code-point
-- order of the tag, joined by ';'.
SELECT component AS user_key, '2026-11-07' AS day, string_agg(tag || ',' || CAST(weight AS VARCHAR), ';' ORDER BY tag) AS tags
FROM (
    WITH comp AS (
      SELECT * FROM (
        WITH RECURSIVE rows AS (
          SELECT list_filter([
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
          ], lambda x: x IS NOT NULL) AS ids
          FROM ad_log
          WHERE coalesce(imei <> '', false) OR coalesce(mac <> '', false) OR coalesce(openudid <> '', false) OR coalesce(androidid <> '', false) OR coalesce(idfa <> '', false) OR coalesce(imeimd5 <> '', false) OR coalesce(macmd5 <> '', false) OR coalesce(openudidmd5 <> '', false) OR coalesce(androididmd5 <> '', false) OR coalesce(idfamd5 <> '', false) OR coalesce(imeisha1 <> '', false) OR coalesce(macsha1 <> '', false) OR coalesce(openudidsha1 <> '', false) OR coalesce(androididsha1 <> '', false) OR coalesce(idfasha1 <> '', false)
        ), star AS (
          SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM rows WHERE len(ids) > 0
        ), edges AS (
          SELECT src, dst FROM star UNION SELECT dst, src FROM star
        ), reach(id, comp) AS (
          SELECT src, src FROM edges
          UNION
          SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.id
        ), components AS (
          SELECT id, min(comp) AS component FROM reach GROUP BY id
        )
        SELECT id, component FROM components
      ) AS c
    ), prof AS (
      SELECT * FROM (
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
        ), cells AS (
          SELECT user_key, CASE WHEN lon BETWEEN 73.0 AND 135.0 AND lat BETWEEN 3.0 AND 54.0 THEN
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
            SELECT user_key, lon, lat,
              CAST(least(greatest(floor((lon - (-180.0)) / 360.0 * 1048576.0), 0), 1048575) AS BIGINT) AS x,
              CAST(least(greatest(floor((lat - (-90.0)) / 180.0 * 1048576.0), 0), 1048575) AS BIGINT) AS y
            FROM (SELECT user_key, coalesce(CASE WHEN regexp_full_match(long, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lon, coalesce(CASE WHEN regexp_full_match(lat, '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lat FROM keyed) AS parsed
          ) AS scaled
        ), areas AS (
          SELECT c.user_key, unnest(string_split(a.areas, ',')) AS tag
          FROM cells c JOIN area_cache a ON a.geohash = c.geohash
        ), all_tags AS (
          SELECT user_key, tag FROM t
          UNION ALL
          SELECT user_key, tag FROM areas WHERE tag <> ''
        )
        SELECT user_key, tag, CAST(count(*) AS BIGINT) AS weight FROM all_tags GROUP BY user_key, tag
      ) AS p
    ), unified AS (
      SELECT comp.component, prof.tag, prof.weight FROM prof JOIN comp ON comp.id = prof.user_key
      UNION ALL
      SELECT component, id AS tag, 0 AS weight FROM comp
    )
    SELECT component, tag, CAST(sum(weight) AS BIGINT) AS weight
    FROM unified
    GROUP BY component, tag
) AS persons
GROUP BY component
