"""Schemas of the raw status JSON and of the stored tables.

Only the fields the jobs read are declared; ``from_json`` ignores the rest.
The top-level ``lang`` is read as ``variant`` so that a key holding JSON
``null`` (a variant null) can be told apart from a missing key (SQL NULL)
in the same single parse.
"""

from __future__ import annotations

_URLS = "array<struct<url: string, expanded_url: string>>"
_USER = "struct<id: bigint, screen_name: string, verified: boolean, followers_count: int, location: string>"
_CORE = (
    "id bigint, text string, truncated boolean, lang {lang}, created_at string, "
    f"user {_USER}, in_reply_to_status_id bigint, is_quote_status boolean, "
    f"quoted_status_id bigint, urls {_URLS}, entities struct<urls: {_URLS}>, "
    f"extended_tweet struct<full_text: string, entities struct<urls: {_URLS}>>"
)
_NESTED_CORE = _CORE.format(lang="string")

# A status, its quoted status, and its reposted status (which may quote).
STATUS_DDL = (
    _CORE.format(lang="variant")
    + f", quoted_status struct<{_NESTED_CORE}>"
    + f", retweeted_status struct<{_NESTED_CORE}, quoted_status struct<{_NESTED_CORE}>>"
    + ", _corrupt_record string"
)

STATUS_MESSAGES_DDL = (
    "topic_partition int, msg_offset bigint, received_at timestamp, msg_value string"
)

POSTS_DDL = (
    "id bigint, text string, lang string, created_at timestamp, user_verified boolean, "
    "user_followers int, reply_to bigint, retweet_of bigint, factchecked boolean, "
    "positive_score double, negative_score double, country string, keywords array<string>"
)

REJECTS_DDL = "topic_partition int, msg_offset bigint, msg_value string, reject_reason string"
