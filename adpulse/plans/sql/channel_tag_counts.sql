-- Channel tag emissions per tag.
WITH t AS (
  SELECT unnest([CASE WHEN adplatformproviderid IS NOT NULL THEN 'CN' || CAST(adplatformproviderid AS VARCHAR) END]) AS tag
  FROM ad_log l 
)
SELECT tag, CAST(count(*) AS BIGINT) AS n FROM t WHERE tag IS NOT NULL GROUP BY tag
