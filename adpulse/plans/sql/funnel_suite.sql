-- All six funnel reports in long form, one block per dimension; key2 is NULL outside region.
SELECT 'region' AS dimension, provincename AS key1, cityname AS key2, ct_initial_request, ct_valid_request, ct_ad_request, ct_join_bidding, ct_success_bidding, ct_show, ct_click, winprice, adpayment
FROM (
  SELECT provincename, cityname,
    CAST(count_if(coalesce(requestmode = 1 AND processnode >= 1, false)) AS BIGINT) AS ct_initial_request,
    CAST(0 AS BIGINT) AS ct_valid_request,
    CAST(0 AS BIGINT) AS ct_ad_request,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false)) AS BIGINT) AS ct_join_bidding,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false)) AS BIGINT) AS ct_success_bidding,
    CAST(count_if(coalesce(requestmode = 2 AND iseffective = 1, false)) AS BIGINT) AS ct_show,
    CAST(count_if(coalesce(requestmode = 3 AND iseffective = 1, false)) AS BIGINT) AS ct_click,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN winprice END), 0) / 1000.0 AS winprice,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN adpayment END), 0) / 1000.0 AS adpayment
  FROM ad_log
  GROUP BY provincename, cityname
) AS region_report
UNION ALL
SELECT 'carrier' AS dimension, ispname AS key1, CAST(NULL AS VARCHAR) AS key2, ct_initial_request, ct_valid_request, ct_ad_request, ct_join_bidding, ct_success_bidding, ct_show, ct_click, winprice, adpayment
FROM (
  SELECT ispname,
    CAST(count_if(coalesce(requestmode = 1 AND processnode >= 1, false)) AS BIGINT) AS ct_initial_request,
    CAST(0 AS BIGINT) AS ct_valid_request,
    CAST(0 AS BIGINT) AS ct_ad_request,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false)) AS BIGINT) AS ct_join_bidding,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false)) AS BIGINT) AS ct_success_bidding,
    CAST(count_if(coalesce(requestmode = 2 AND iseffective = 1, false)) AS BIGINT) AS ct_show,
    CAST(count_if(coalesce(requestmode = 3 AND iseffective = 1, false)) AS BIGINT) AS ct_click,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN winprice END), 0) / 1000.0 AS winprice,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN adpayment END), 0) / 1000.0 AS adpayment
  FROM ad_log
  GROUP BY ispname
) AS carrier_report
UNION ALL
SELECT 'network' AS dimension, networkmannername AS key1, CAST(NULL AS VARCHAR) AS key2, ct_initial_request, ct_valid_request, ct_ad_request, ct_join_bidding, ct_success_bidding, ct_show, ct_click, winprice, adpayment
FROM (
  SELECT networkmannername,
    CAST(count_if(coalesce(requestmode = 1 AND processnode >= 1, false)) AS BIGINT) AS ct_initial_request,
    CAST(0 AS BIGINT) AS ct_valid_request,
    CAST(0 AS BIGINT) AS ct_ad_request,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false)) AS BIGINT) AS ct_join_bidding,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false)) AS BIGINT) AS ct_success_bidding,
    CAST(count_if(coalesce(requestmode = 2 AND iseffective = 1, false)) AS BIGINT) AS ct_show,
    CAST(count_if(coalesce(requestmode = 3 AND iseffective = 1, false)) AS BIGINT) AS ct_click,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN winprice END), 0) / 1000.0 AS winprice,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN adpayment END), 0) / 1000.0 AS adpayment
  FROM ad_log
  GROUP BY networkmannername
) AS network_report
UNION ALL
SELECT 'device' AS dimension, device AS key1, CAST(NULL AS VARCHAR) AS key2, ct_initial_request, ct_valid_request, ct_ad_request, ct_join_bidding, ct_success_bidding, ct_show, ct_click, winprice, adpayment
FROM (
  SELECT CASE WHEN devicetype = 1 THEN '手机' WHEN devicetype = 2 THEN '平板' ELSE '其他' END AS device,
    CAST(count_if(coalesce(requestmode = 1 AND processnode >= 1, false)) AS BIGINT) AS ct_initial_request,
    CAST(0 AS BIGINT) AS ct_valid_request,
    CAST(0 AS BIGINT) AS ct_ad_request,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false)) AS BIGINT) AS ct_join_bidding,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false)) AS BIGINT) AS ct_success_bidding,
    CAST(count_if(coalesce(requestmode = 2 AND iseffective = 1, false)) AS BIGINT) AS ct_show,
    CAST(count_if(coalesce(requestmode = 3 AND iseffective = 1, false)) AS BIGINT) AS ct_click,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN winprice END), 0) / 1000.0 AS winprice,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN adpayment END), 0) / 1000.0 AS adpayment
  FROM ad_log
  GROUP BY 1
) AS device_report
UNION ALL
SELECT 'os' AS dimension, client AS key1, CAST(NULL AS VARCHAR) AS key2, ct_initial_request, ct_valid_request, ct_ad_request, ct_join_bidding, ct_success_bidding, ct_show, ct_click, winprice, adpayment
FROM (
  SELECT CASE WHEN client = 1 THEN 'android' WHEN client = 2 THEN 'ios' WHEN client = 3 THEN 'wp' ELSE '其他' END AS client,
    CAST(count_if(coalesce(requestmode = 1 AND processnode >= 1, false)) AS BIGINT) AS ct_initial_request,
    CAST(count_if(coalesce(requestmode = 1 AND processnode >= 2, false)) AS BIGINT) AS ct_valid_request,
    CAST(count_if(coalesce(requestmode = 1 AND processnode = 3, false)) AS BIGINT) AS ct_ad_request,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false)) AS BIGINT) AS ct_join_bidding,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0, false)) AS BIGINT) AS ct_success_bidding,
    CAST(count_if(coalesce(requestmode = 2 AND iseffective = 1, false)) AS BIGINT) AS ct_show,
    CAST(count_if(coalesce(requestmode = 3 AND iseffective = 1, false)) AS BIGINT) AS ct_click,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice END), 0) / 1000.0 AS winprice,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment END), 0) / 1000.0 AS adpayment
  FROM ad_log
  GROUP BY 1
) AS os_report
UNION ALL
SELECT 'media' AS dimension, appname AS key1, CAST(NULL AS VARCHAR) AS key2, ct_initial_request, ct_valid_request, ct_ad_request, ct_join_bidding, ct_success_bidding, ct_show, ct_click, winprice, adpayment
FROM (
  WITH tokens AS (
    SELECT line_no,
           string_split_regex(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS t
    FROM app_dict_lines
    WHERE value IS NOT NULL
  ), dict AS (
    SELECT t[5] AS appid, arg_max(t[2], line_no) AS dict_name FROM tokens WHERE len(t) >= 5 GROUP BY t[5]
  ), named AS (
    SELECT l.*, CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
                     THEN l.appname ELSE coalesce(d.dict_name, '其他') END AS app_display
    FROM ad_log l LEFT JOIN dict d ON l.appid = d.appid
       AND regexp_matches(l.appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
  )
  SELECT app_display AS appname,
    CAST(count_if(coalesce(requestmode = 1 AND processnode >= 1, false)) AS BIGINT) AS ct_initial_request,
    CAST(0 AS BIGINT) AS ct_valid_request,
    CAST(0 AS BIGINT) AS ct_ad_request,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false)) AS BIGINT) AS ct_join_bidding,
    CAST(count_if(coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false)) AS BIGINT) AS ct_success_bidding,
    CAST(count_if(coalesce(requestmode = 2 AND iseffective = 1, false)) AS BIGINT) AS ct_show,
    CAST(count_if(coalesce(requestmode = 3 AND iseffective = 1, false)) AS BIGINT) AS ct_click,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN winprice END), 0) / 1000.0 AS winprice,
    coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN adpayment END), 0) / 1000.0 AS adpayment
  FROM named
  GROUP BY 1
) AS media_report
