WITH reacted AS (
    SELECT DISTINCT id, coalesce(retweet_of, reply_to) AS original, created_at, user_verified, user_followers, factchecked,
           positive_score, country, keywords, lang
    FROM posts WHERE reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text <> 'RT')
), spoken AS (
    SELECT original, count(DISTINCT lang) AS languages FROM reacted GROUP BY original
)
SELECT original, lang, count(*) AS reactions, any_value(languages) AS languages
FROM reacted JOIN spoken USING (original) GROUP BY original, lang
