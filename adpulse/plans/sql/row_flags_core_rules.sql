-- The nine funnel measures of every ad-log row under the core rules:
-- counts as 0/1, money in units when the row is paid, else 0.
SELECT
  CASE WHEN coalesce(requestmode = 1 AND processnode >= 1, false) THEN 1 ELSE 0 END AS ct_initial_request,
  0 AS ct_valid_request,
  0 AS ct_ad_request,
  CASE WHEN coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1, false) THEN 1 ELSE 0 END AS ct_join_bidding,
  CASE WHEN coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false) THEN 1 ELSE 0 END AS ct_success_bidding,
  CASE WHEN coalesce(requestmode = 2 AND iseffective = 1, false) THEN 1 ELSE 0 END AS ct_show,
  CASE WHEN coalesce(requestmode = 3 AND iseffective = 1, false) THEN 1 ELSE 0 END AS ct_click,
  CASE WHEN coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false) THEN coalesce(winprice, 0) / 1000.0 ELSE 0.0 END AS winprice,
  CASE WHEN coalesce(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0, false) THEN coalesce(adpayment, 0) / 1000.0 ELSE 0.0 END AS adpayment
FROM ad_log
