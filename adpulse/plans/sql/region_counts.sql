-- Rows per province and city.
SELECT CAST(count(*) AS BIGINT) AS ct, provincename, cityname
FROM ad_log
GROUP BY provincename, cityname
