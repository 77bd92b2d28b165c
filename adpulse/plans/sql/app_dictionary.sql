-- App dictionary entries: trailing whitespace removed, split on each single
-- whitespace character, five tokens needed, the latest line winning per app ID.
WITH tokens AS (
  SELECT line_no,
         string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS t
  FROM app_dict_lines
  WHERE value IS NOT NULL
)
SELECT t[5] AS appid, arg_max(t[2], line_no) AS appname
FROM tokens
WHERE len(t) >= 5
GROUP BY t[5]
