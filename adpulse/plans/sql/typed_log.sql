-- The typed ad log as stored.
SELECT * FROM ad_log
