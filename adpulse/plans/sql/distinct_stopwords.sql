-- The stopword set: each stored word once, exactly as written.
SELECT DISTINCT word FROM stopwords WHERE word IS NOT NULL
