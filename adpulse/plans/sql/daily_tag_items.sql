-- Daily tag strings split into items; each item splits at its last comma.
WITH items AS (
  SELECT user_key, day, unnest(string_split(tags, ';')) AS item
  FROM daily_store
  WHERE tags IS NOT NULL
), parsed AS (
  SELECT user_key, day,
         regexp_extract(item, '(?s)^(.*),([^,]*)$', 1) AS tag,
         regexp_extract(item, '(?s)^(.*),([^,]*)$', 2) AS w,
         contains(item, ',') AS has_comma
  FROM items
)
SELECT user_key, day, tag, CAST(sum(TRY_CAST(w AS BIGINT)) AS BIGINT) AS weight
FROM parsed
WHERE has_comma AND tag <> '' AND regexp_full_match(w, '[+-]?[0-9]+')
GROUP BY user_key, day, tag
