"""Reference SQL (DuckDB) for the queries over the raw message stream.

All of them start from the same steps, kept in ``GATED_STATUSES``: one row
per ``(topic_partition, msg_offset)``, JSON validity, the status test (an
``id`` and a ``lang`` key), the time parse and the language gate. Fields are
read with JSON paths, independently of the Spark schema.
"""

# Fact-checking URL fragments, matched as case-sensitive substrings.
_FRAGMENTS = (
    "politifact.com", "factcheck.org", "flackcheck.org", "opensecrets.org",
    "washingtonpost.com/news/fact-checker/", "snopes.com",
    "eporterslab.org/fact-checking", "ifcncodeofprinciples", "sciencefeedback.co",
    "climatefeedback.org", "healthfeedback.org",
)


def _any_fragment(expr: str) -> str:
    tests = " OR ".join(f"contains({expr}, '{f}')" for f in _FRAGMENTS)
    return f"coalesce(({tests}), false)"


def _str(path: str) -> str:
    return f"json_extract_string(js, '$.{path}')"


def _full(prefix: str) -> str:
    p = f"{prefix}." if prefix else ""
    return (f"CASE WHEN {_str(p + 'truncated')} = 'true' "
            f"THEN {_str(p + 'extended_tweet.full_text')} ELSE {_str(p + 'text')} END")


def _time(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '^(?i)(mon|tue|wed|thu|fri|sat|sun) ') "
            f"THEN try_strptime(substr({expr}, 5), '%b %d %H:%M:%S %z %Y') END")


MESSAGES = """
WITH m AS (
    SELECT topic_partition, msg_offset,
           any_value(received_at) AS received_at, any_value(msg_value) AS msg_value
    FROM status_messages GROUP BY topic_partition, msg_offset
), j AS (
    SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value)
                   THEN json_type(msg_value) = 'OBJECT' ELSE false END AS valid_json
    FROM m
), d AS (
    SELECT *, CASE WHEN valid_json THEN CAST(msg_value AS JSON) END AS js FROM j
), st AS (
    SELECT *, coalesce(valid_json AND json_type(js, '$.id') IS NOT NULL
                       AND json_type(js, '$.id') <> 'NULL'
                       AND list_contains(json_keys(js), 'lang'), false) AS is_status
    FROM d
), s AS (
    SELECT *,
           CASE WHEN is_status THEN CAST(""" + _str("id") + """ AS BIGINT) END AS status_id,
           CASE WHEN is_status THEN """ + _str("lang") + """ END AS lang,
           CASE WHEN is_status THEN """ + _time(_str("created_at")) + """ END AS created_at
    FROM st
)"""

GATED_STATUSES = MESSAGES + """
, g AS (
    SELECT * FROM s
    WHERE is_status AND (lang IS NULL OR lang IN ('de', 'en', 'es', 'fr', 'it', 'pt', 'el', 'ru'))
), k AS (
    SELECT *,
        CASE WHEN """ + _str("in_reply_to_status_id") + """ IS NOT NULL
                  AND coalesce(""" + _str("is_quote_status") + """ = 'true', false) THEN 'reply_quote'
             WHEN """ + _str("in_reply_to_status_id") + """ IS NOT NULL THEN 'reply'
             WHEN coalesce(""" + _str("is_quote_status") + """ = 'true', false)
                  AND coalesce(json_type(js, '$.retweeted_status') = 'OBJECT', false) THEN 'retweeted_quote'
             WHEN coalesce(""" + _str("is_quote_status") + """ = 'true', false) THEN 'quote'
             WHEN coalesce(json_type(js, '$.retweeted_status') = 'OBJECT', false) THEN 'retweet'
             ELSE 'none' END AS kind
    FROM g
)"""

_FLAT = """
, f AS (
    SELECT topic_partition, msg_offset, kind, msg_value,
        CASE WHEN kind = 'retweeted_quote' THEN {rq_id}
             ELSE CAST(""" + _str("id") + """ AS BIGINT) END AS id,
        CASE WHEN kind = 'retweet' THEN 'RT'
             WHEN kind = 'retweeted_quote' THEN """ + _full("retweeted_status") + """
             ELSE """ + _full("") + """ END AS text,
        CASE WHEN kind = 'retweeted_quote' THEN """ + _str("retweeted_status.lang") + """
             ELSE lang END AS lang,
        CASE WHEN kind = 'retweeted_quote' THEN {rq_time}
             ELSE created_at END AS created_at,
        CAST(json_extract(js, '$.user.verified') AS BOOLEAN) AS user_verified,
        CAST(json_extract(js, '$.user.followers_count') AS INTEGER) AS user_followers,
        """ + _str("user.location") + """ AS location,
        CASE WHEN kind IN ('reply', 'reply_quote')
             THEN CAST(""" + _str("in_reply_to_status_id") + """ AS BIGINT) END AS reply_to,
        CASE WHEN kind IN ('reply_quote', 'quote') THEN CAST(""" + _str("quoted_status_id") + """ AS BIGINT)
             WHEN kind = 'retweeted_quote' THEN CAST(""" + _str("retweeted_status.quoted_status_id") + """ AS BIGINT)
             WHEN kind = 'retweet' THEN CAST(""" + _str("retweeted_status.id") + """ AS BIGINT) END AS retweet_of,
        CASE WHEN kind = 'reply_quote' THEN true
             WHEN kind = 'retweet' THEN false
             WHEN kind = 'retweeted_quote' THEN """ + _any_fragment(_str("retweeted_status.urls[0].expanded_url")) + """
             ELSE """ + _any_fragment(_str("urls[0].expanded_url")) + """ END AS factchecked,
        CASE WHEN kind = 'reply' THEN """ + _full("") + """
             WHEN kind = 'reply_quote' THEN """ + _str("text") + """ || ': "' || """ + _str("quoted_status.text") + """ || '"'
             WHEN kind = 'retweeted_quote' THEN coalesce(""" + _str("quoted_status.text") + """, """ + _full("retweeted_status") + """)
             WHEN kind = 'quote' THEN coalesce(""" + _str("quoted_status.text") + """, """ + _full("") + """)
             WHEN kind = 'retweet' THEN """ + _str("retweeted_status.text") + """ END AS keyword_text,
        CASE WHEN kind = 'reply_quote' THEN """ + _str("text") + """ IS NOT NULL AND """ + _str("quoted_status.text") + """ IS NOT NULL
             WHEN kind = 'retweeted_quote' THEN """ + _str("retweeted_status.quoted_status_id") + """ IS NOT NULL
             WHEN kind = 'quote' THEN """ + _str("quoted_status_id") + """ IS NOT NULL
             WHEN kind = 'retweet' THEN """ + _str("retweeted_status.id") + """ IS NOT NULL
                                       AND """ + _str("retweeted_status.text") + """ IS NOT NULL
             ELSE true END AS needs_ok,
        coalesce(json_type(js, '$.user') = 'OBJECT', false) AS has_user
    FROM k
), fl AS (
    SELECT *, (id IS NULL OR created_at IS NULL OR text IS NULL OR NOT has_user OR NOT needs_ok) AS missing
    FROM f
)"""

FLATTENED = GATED_STATUSES + _FLAT.format(
    rq_id="CAST(" + _str("retweeted_status.id") + " AS BIGINT)",
    rq_time=_time(_str("retweeted_status.created_at")),
)
FLATTENED_CORRECTED = GATED_STATUSES + _FLAT.format(
    rq_id="CAST(" + _str("id") + " AS BIGINT)",
    rq_time="created_at",
)

_BRANCH_COLS = """topic_partition, msg_offset, id, text, lang, created_at, user_verified,
       user_followers, location, reply_to, retweet_of, factchecked, keyword_text"""

DECODED_STATUSES = MESSAGES + """
SELECT topic_partition, msg_offset, received_at, valid_json, is_status, status_id, lang, created_at
FROM s
"""

DISTINCT_MESSAGES = """
SELECT topic_partition, msg_offset, any_value(received_at) AS received_at,
       any_value(msg_value) AS msg_value
FROM status_messages GROUP BY topic_partition, msg_offset
"""

LANGUAGE_GATE = GATED_STATUSES + """
SELECT topic_partition, msg_offset, status_id, lang FROM g
"""

STATUS_KINDS = GATED_STATUSES + """
SELECT topic_partition, msg_offset, status_id, kind FROM k
"""

CONDENSED_STATUSES = GATED_STATUSES + """
SELECT topic_partition, msg_offset, CAST(""" + _str("id") + """ AS BIGINT) AS id,
       """ + _full("") + """ AS text, lang, created_at,
       CAST(json_extract(js, '$.user.verified') AS BOOLEAN) AS user_verified,
       CAST(json_extract(js, '$.user.followers_count') AS INTEGER) AS user_followers,
       """ + _str("user.location") + """ AS location
FROM k
"""


def _branch(kind: str, corrected: bool = False) -> str:
    base = FLATTENED_CORRECTED if corrected else FLATTENED
    return base + f"\nSELECT {_BRANCH_COLS}\nFROM fl WHERE kind = '{kind}' AND NOT missing\n"


REPLY_POSTS = _branch("reply")
REPLY_QUOTE_POSTS = _branch("reply_quote")
RETWEETED_QUOTE_POSTS = _branch("retweeted_quote")
QUOTE_POSTS = _branch("quote", corrected=True)
BARE_RETWEET_POSTS = _branch("retweet")

NORMALIZED_STATUSES = FLATTENED + """
SELECT topic_partition, msg_offset, kind, id, text, lang, created_at, user_verified,
       user_followers, location, reply_to, retweet_of, factchecked, keyword_text
FROM fl WHERE kind IN ('reply', 'reply_quote', 'retweeted_quote', 'retweet') AND NOT missing
"""

NORMALIZED_STATUSES_CORRECTED = FLATTENED_CORRECTED + """
SELECT topic_partition, msg_offset, kind, id, text, lang, created_at, user_verified,
       user_followers, location, reply_to, retweet_of, factchecked, keyword_text
FROM fl WHERE kind IN ('reply', 'reply_quote', 'retweeted_quote', 'quote', 'retweet') AND NOT missing
"""

DISCUSSION_AUDIENCE = FLATTENED + """, authors AS (
    SELECT DISTINCT topic_partition, msg_offset,
           CASE WHEN json_valid(msg_value) THEN CAST(json_extract_string(msg_value, '$.user.id') AS BIGINT) END AS user_id
    FROM status_messages
), best AS (
    SELECT coalesce(retweet_of, reply_to) AS original, user_id, count(*) AS times,
           coalesce(bool_or(CAST(user_verified AS BOOLEAN)), false) AS verified,
           greatest(coalesce(max(CAST(user_followers AS BIGINT)), 0), 0) AS followers
    FROM fl JOIN authors USING (topic_partition, msg_offset)
    WHERE kind IN ('reply', 'reply_quote', 'retweeted_quote', 'retweet') AND NOT missing AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT original, CAST(sum(times) AS BIGINT) AS reactions, count(*) AS users,
       count(*) FILTER (WHERE verified) AS verified_users, CAST(sum(followers) AS BIGINT) AS audience
FROM best GROUP BY original
"""

LOCATION_ROUTES = FLATTENED + """
SELECT topic_partition, msg_offset, kind, location,
       CASE WHEN location IS NULL THEN 'none'
            WHEN kind = 'retweet' THEN 'lookup'
            WHEN length(location) > 4 THEN 'lookup'
            ELSE 'lost' END AS route
FROM fl WHERE kind IN ('reply', 'reply_quote', 'retweeted_quote', 'retweet') AND NOT missing
"""

CONFORMED_POSTS = FLATTENED + """
SELECT topic_partition, msg_offset, CAST(length(text) AS INTEGER) AS text_length,
       CASE WHEN length(text) > 500 THEN 'text' WHEN length(lang) > 10 THEN 'lang' END AS violation,
       (CASE WHEN length(text) > 500 THEN 'text' WHEN length(lang) > 10 THEN 'lang' END) IS NULL AS conform_ok
FROM fl WHERE kind IN ('reply', 'reply_quote', 'retweeted_quote', 'retweet') AND NOT missing
"""


def _first_entity_link(prefix: str) -> str:
    return (f"CASE WHEN coalesce(json_type(js, '$.{prefix}.extended_tweet') NOT IN ('NULL'), false) "
            f"THEN {_str(prefix + '.extended_tweet.entities.urls[0].expanded_url')} "
            f"ELSE {_str(prefix + '.entities.urls[0].expanded_url')} END")


EMBEDDED_LINKS = GATED_STATUSES + """
SELECT topic_partition, msg_offset,
       CASE WHEN json_type(js, '$.quoted_status') = 'OBJECT' THEN """ + _first_entity_link("quoted_status") + """ END AS quote_link,
       CASE WHEN json_type(js, '$.retweeted_status') = 'OBJECT' THEN """ + _first_entity_link("retweeted_status") + """ END AS retweet_link
FROM k
WHERE json_type(js, '$.quoted_status') = 'OBJECT' OR json_type(js, '$.retweeted_status') = 'OBJECT'
"""

FIRST_LINK_FACTCHECKS = GATED_STATUSES + """
SELECT topic_partition, msg_offset, status_id,
       """ + _any_fragment(_str("urls[0].expanded_url")) + """ AS factchecked
FROM k
"""


def _joined_links(prefix: str, lst: str) -> str:
    path = f"{prefix}.{lst}" if prefix else lst
    return f"coalesce(array_to_string(json_extract_string(js, '$.{path}[*].expanded_url'), chr(10)), '')"


_ALL_LINKS = " || chr(10) || ".join(
    _joined_links(p, lst)
    for p in ("", "quoted_status", "retweeted_status")
    for lst in ("urls", "entities.urls", "extended_tweet.entities.urls")
)

ALL_LINK_FACTCHECKS = GATED_STATUSES + """
SELECT topic_partition, msg_offset, status_id,
       """ + _any_fragment("(" + _ALL_LINKS + ")") + """ AS factchecked
FROM k
"""

_REASONS = """
, r AS (
    SELECT s.topic_partition, s.msg_offset, s.msg_value, s.valid_json, s.is_status, s.lang AS gate_lang,
           fl.kind, fl.missing, fl.location, fl.text, fl.lang
    FROM s LEFT JOIN fl ON fl.topic_partition = s.topic_partition AND fl.msg_offset = s.msg_offset
), rr AS (
    SELECT *, CASE
        WHEN NOT valid_json THEN 'corrupt_json'
        WHEN NOT is_status THEN 'not_a_status'
        WHEN gate_lang IS NOT NULL AND gate_lang NOT IN ('de', 'en', 'es', 'fr', 'it', 'pt', 'el', 'ru') THEN 'language'
        WHEN kind = 'none' THEN 'not_a_reaction'
        WHEN kind = 'quote' THEN 'plain_quote'
        WHEN missing THEN 'missing_field'
        WHEN kind <> 'retweet' AND location IS NOT NULL AND length(location) <= 4 THEN 'short_location'
        WHEN length(text) > 500 OR length(lang) > 10 THEN 'too_long'
        END AS reject_reason
    FROM r
)"""

REJECTED_STATUSES = FLATTENED + _REASONS + """
SELECT topic_partition, msg_offset, msg_value, reject_reason FROM rr WHERE reject_reason IS NOT NULL
"""

STORED_STATUS_KEYS = FLATTENED + _REASONS + """
SELECT topic_partition, msg_offset FROM rr WHERE reject_reason IS NULL
"""

ARRIVAL_LAG = MESSAGES + """
, lagged AS (
    SELECT received_at, epoch_us(received_at) / 1e6 - epoch_us(created_at) / 1e6 AS lag
    FROM s WHERE is_status AND created_at IS NOT NULL
)
SELECT date_trunc('hour', received_at) AS hour_start, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(CASE WHEN lag > 3600 THEN 1 END) AS BIGINT) AS late,
       max(lag) AS max_lag_seconds
FROM lagged GROUP BY 1
"""

DUPLICATE_DELIVERIES = """
SELECT topic_partition, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT msg_offset) AS BIGINT) AS messages,
       CAST(count(*) - count(DISTINCT msg_offset) AS BIGINT) AS repeated
FROM status_messages GROUP BY topic_partition
"""

# Query name -> SQL text.
# Accounts with two posts in common that both shared within a day, and their connected groups.
COORDINATED_ACCOUNTS = """
WITH RECURSIVE kept AS (""" + NORMALIZED_STATUSES + """), own AS (""" + CONDENSED_STATUSES + """), shares AS (
    SELECT DISTINCT CAST(json_extract_string(m.msg_value, '$.user.id') AS BIGINT) AS account,
           CAST(json_extract_string(m.msg_value, '$.retweeted_status.id') AS BIGINT) AS post, own.created_at AS at
    FROM kept JOIN own USING (topic_partition, msg_offset) JOIN status_messages m USING (topic_partition, msg_offset)
    WHERE kept.kind IN ('retweet', 'retweeted_quote')
), links AS (
    SELECT x.account AS a, y.account AS b FROM shares x JOIN shares y ON x.post = y.post AND x.account <> y.account
    WHERE abs(epoch(x.at) - epoch(y.at)) <= 86400 GROUP BY ALL HAVING count(DISTINCT x.post) >= 2
), reached AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT r.a AS user_id, least(r.a, min(r.b)) AS group_id,
       (SELECT count(*) FROM links l WHERE l.a = r.a) AS partners, count(*) AS members
FROM reached r GROUP BY r.a
"""

QUERIES = {
    "decode_statuses": DECODED_STATUSES,
    "dedupe_messages": DISTINCT_MESSAGES,
    "filter_languages": LANGUAGE_GATE,
    "classify_statuses": STATUS_KINDS,
    "condense_statuses": CONDENSED_STATUSES,
    "reply_posts": REPLY_POSTS,
    "reply_quote_posts": REPLY_QUOTE_POSTS,
    "retweeted_quote_posts": RETWEETED_QUOTE_POSTS,
    "quote_posts": QUOTE_POSTS,
    "bare_retweet_posts": BARE_RETWEET_POSTS,
    "normalize_statuses": NORMALIZED_STATUSES,
    "normalize_statuses_corrected": NORMALIZED_STATUSES_CORRECTED,
    "discussion_audience": DISCUSSION_AUDIENCE,
    "route_by_location": LOCATION_ROUTES,
    "conform_posts": CONFORMED_POSTS,
    "embedded_links": EMBEDDED_LINKS,
    "flag_factchecks": FIRST_LINK_FACTCHECKS,
    "flag_factchecks_all_links": ALL_LINK_FACTCHECKS,
    "rejected_statuses": REJECTED_STATUSES,
    "arrival_lag": ARRIVAL_LAG,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "coordinated_accounts": COORDINATED_ACCOUNTS,
}
