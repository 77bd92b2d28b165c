-- Keyword tag emissions per tag (3 to 8 UTF-16 units, stopwords removed).
WITH words AS (SELECT unnest(string_split(keywords, '|')) AS w FROM ad_log WHERE keywords IS NOT NULL)
SELECT 'K' || w AS tag, CAST(count(*) AS BIGINT) AS n
FROM words
WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
GROUP BY 1
