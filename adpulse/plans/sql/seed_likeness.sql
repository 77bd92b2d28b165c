-- Users without the most held app tag, scored by the cosine to the mean profile of its holders.
WITH cells AS (SELECT user_key, tag, ln(1 + weight) AS entry FROM tag_store WHERE weight > 0),
seed AS (
  SELECT tag FROM cells WHERE starts_with(tag, 'APP') GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1
),
seed_users AS (SELECT user_key FROM cells WHERE tag IN (SELECT tag FROM seed)),
vectors AS (
  SELECT user_key, tag, entry / sqrt(sum(entry * entry) OVER (PARTITION BY user_key)) AS entry
  FROM cells WHERE tag NOT IN (SELECT tag FROM seed)
),
profile AS (
  SELECT tag, sum(entry) AS of_seeds FROM vectors WHERE user_key IN (SELECT user_key FROM seed_users) GROUP BY tag
)
SELECT user_key,
  coalesce(sum(entry * of_seeds) / (SELECT sqrt(sum(of_seeds * of_seeds)) FROM profile), 0) AS score,
  count(of_seeds) AS shared
FROM vectors LEFT JOIN profile USING (tag)
WHERE user_key NOT IN (SELECT user_key FROM seed_users)
GROUP BY user_key
