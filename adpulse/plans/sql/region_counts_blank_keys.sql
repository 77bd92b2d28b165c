-- Rows per province and city with NULL names counted as ''.
SELECT CAST(count(*) AS BIGINT) AS ct, coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname
FROM ad_log
GROUP BY 2, 3
