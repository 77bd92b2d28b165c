-- Ad-log rows with at least one device ID that is a non-empty string.
SELECT *
FROM ad_log
WHERE coalesce(imei <> '', false)
   OR coalesce(mac <> '', false)
   OR coalesce(openudid <> '', false)
   OR coalesce(androidid <> '', false)
   OR coalesce(idfa <> '', false)
   OR coalesce(imeimd5 <> '', false)
   OR coalesce(macmd5 <> '', false)
   OR coalesce(openudidmd5 <> '', false)
   OR coalesce(androididmd5 <> '', false)
   OR coalesce(idfamd5 <> '', false)
   OR coalesce(imeisha1 <> '', false)
   OR coalesce(macsha1 <> '', false)
   OR coalesce(openudidsha1 <> '', false)
   OR coalesce(androididsha1 <> '', false)
   OR coalesce(idfasha1 <> '', false)
