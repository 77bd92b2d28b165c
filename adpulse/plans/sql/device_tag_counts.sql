-- Device code emissions per tag.
WITH t AS (
  SELECT unnest([CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END,
     CASE WHEN networkmannername = 'Wifi' THEN 'D00020001' WHEN networkmannername = '4G' THEN 'D00020002'
          WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G' THEN 'D00020004' ELSE 'D00020005' END,
     CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002'
          WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END]) AS tag
  FROM ad_log l 
)
SELECT tag, CAST(count(*) AS BIGINT) AS n FROM t WHERE tag IS NOT NULL GROUP BY tag
