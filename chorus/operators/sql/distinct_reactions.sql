SELECT id, retweet_of AS original, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
FROM posts WHERE text <> 'RT' AND retweet_of IS NOT NULL AND reply_to IS NULL
UNION
SELECT id, retweet_of, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
FROM posts WHERE retweet_of IS NOT NULL AND reply_to IS NOT NULL
UNION
SELECT id, reply_to, created_at, user_verified, user_followers, factchecked, positive_score, country, keywords
FROM posts WHERE retweet_of IS NULL AND reply_to IS NOT NULL
