-- Stored tag cells of the users that have a daily row for 2026-11-07.
SELECT user_key, tag, weight
FROM tag_store
WHERE user_key IN (SELECT user_key FROM daily_store WHERE day = '2026-11-07')
