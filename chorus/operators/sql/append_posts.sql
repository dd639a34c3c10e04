SELECT id, text, lang, created_at, user_verified, user_followers, reply_to, retweet_of,
       factchecked, positive_score, negative_score, country, keywords
FROM posts
