-- Daily funnel by province and city under the sql rules; malformed times give a NULL day.
SELECT CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN substr(requestdate, 1, 10) END AS day,
  provincename, cityname,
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
GROUP BY 1, 2, 3
