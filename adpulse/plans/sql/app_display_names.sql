-- Every row's app ID, stored name and display name: the stored name unless
-- blank, else the dictionary name of the app ID, else '其他'.
WITH tokens AS (
  SELECT line_no,
         string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS t
  FROM app_dict_lines
  WHERE value IS NOT NULL
), dict AS (
  SELECT t[5] AS appid, arg_max(t[2], line_no) AS dict_name FROM tokens WHERE len(t) >= 5 GROUP BY t[5]
)
SELECT l.appid, l.appname,
       CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
            THEN l.appname ELSE coalesce(d.dict_name, '其他') END AS app_display
FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid
       AND regexp_matches(l.appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
