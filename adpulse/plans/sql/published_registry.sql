-- The app registry after upserting the dictionary: file entries replace
-- registry names; registry apps absent from the file keep theirs.
WITH tokens AS (
  SELECT line_no,
         string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS t
  FROM app_dict_lines
  WHERE value IS NOT NULL
), entries AS (
  SELECT t[5] AS appid, arg_max(t[2], line_no) AS appname
  FROM tokens
  WHERE len(t) >= 5
  GROUP BY t[5]
)
SELECT appid, appname, true AS from_file FROM entries
UNION ALL
SELECT r.appid, r.appname, false AS from_file
FROM app_registry r
WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.appid = r.appid)
