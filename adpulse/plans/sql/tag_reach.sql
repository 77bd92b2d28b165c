-- Users and total weight per tag over cells with a positive weight.
SELECT tag, CAST(count(DISTINCT user_key) AS BIGINT) AS users, CAST(sum(weight) AS BIGINT) AS total_weight
FROM tag_store
WHERE weight > 0
GROUP BY tag
