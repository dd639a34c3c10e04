"""Hand-made statuses for every kind and every reject reason.

All messages here are made up for the test.
"""

import copy
import json
from datetime import datetime

import pytest

from chorus.operators.normalize import classified_messages, flatten, gated_statuses

BASE = {
    "id": 1, "text": "I disagree", "truncated": False, "lang": "en",
    "created_at": "Mon Jan 01 12:00:00 +0200 2024",
    "user": {"verified": True, "followers_count": 1000, "location": "Berlin, Germany"},
    "in_reply_to_status_id": 100, "is_quote_status": False, "entities": {"urls": []},
}
NESTED = {"id": 7, "text": "a quote", "truncated": False, "lang": "en",
          "created_at": "Sun Dec 31 08:00:00 +0000 2023", "user": {"verified": False},
          "is_quote_status": True, "quoted_status_id": 200, "entities": {"urls": []}}


def status(**changes):
    s = copy.deepcopy(BASE)
    for key, value in changes.items():
        if value is ...:
            s.pop(key, None)
        else:
            s[key] = value
    return json.dumps(s)


CASES = {
    "reply": (status(), "reply", None),
    "truncated_full": (status(truncated=True, extended_tweet={"full_text": "I disagree, at length"}),
                       "reply", None),
    "truncated_missing": (status(truncated=True), "reply", "missing_field"),
    "reply_quote": (status(is_quote_status=True, quoted_status_id=200,
                           quoted_status={"id": 200, "text": "claim"}), "reply_quote", None),
    "reply_quote_missing": (status(is_quote_status=True, quoted_status_id=200),
                            "reply_quote", "missing_field"),
    "retweeted_quote": (status(in_reply_to_status_id=None, is_quote_status=True,
                               retweeted_status=NESTED), "retweeted_quote", None),
    "plain_quote": (status(in_reply_to_status_id=None, is_quote_status=True, quoted_status_id=200),
                    "quote", "plain_quote"),
    "bare_retweet": (status(in_reply_to_status_id=None, retweeted_status={"id": 300, "text": "x"}),
                     "retweet", None),
    "not_a_reaction": (status(in_reply_to_status_id=None), "none", "not_a_reaction"),
    "language": (status(lang="ja"), None, "language"),
    "null_language": (status(lang=None), "reply", None),
    "no_language_key": (status(lang=...), None, "not_a_status"),
    "short_location": (status(user={"verified": True, "followers_count": 1, "location": "USA"}),
                       "reply", "short_location"),
    "short_location_bare": (status(in_reply_to_status_id=None,
                                   retweeted_status={"id": 300, "text": "x"},
                                   user={"verified": True, "followers_count": 1, "location": "USA"}),
                            "retweet", None),
    "too_long": (status(text="x" * 501), "reply", "too_long"),
    "corrupt": ('{"id": 1, "lang": "en", "text": "cut', None, "corrupt_json"),
    "not_json_object": ("[1, 2]", None, "corrupt_json"),
    "null_value": (None, None, "corrupt_json"),
    "delete_notice": ('{"delete": {"status": {"id": 5}}}', None, "not_a_status"),
    "other_time_format": (status(created_at="2024-01-01T10:00:00Z"), "reply", "missing_field"),
}


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(0, i, datetime(2024, 1, 2), value) for i, (value, _, _) in enumerate(CASES.values())]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, "
                                     "received_at timestamp, msg_value string")
    got = classified_messages(df).collect()
    names = list(CASES)
    return {names[r.msg_offset]: r for r in got}


@pytest.mark.parametrize("name", list(CASES))
def test_kind_and_reject_reason(classified, name):
    _, kind, reason = CASES[name]
    row = classified[name]
    assert row.reject_reason == reason
    if reason in (None, "plain_quote", "missing_field", "short_location", "too_long",
                  "not_a_reaction"):
        assert row.kind == kind


def test_stored_fields(classified):
    r = classified["reply"]
    assert (r.reply_to, r.retweet_of, r.factchecked, r.text) == (100, None, False, "I disagree")
    assert r.created_at == datetime(2024, 1, 1, 10, 0, 0)
    assert classified["truncated_full"].text == "I disagree, at length"
    rq = classified["reply_quote"]
    assert (rq.retweet_of, rq.factchecked, rq.keyword_text) == (200, True, 'I disagree: "claim"')
    rt = classified["retweeted_quote"]
    assert (rt.id, rt.retweet_of, rt.reply_to, rt.user_verified) == (7, 200, None, True)
    bare = classified["bare_retweet"]
    assert (bare.text, bare.retweet_of, bare.factchecked, bare.keyword_text) == ("RT", 300, False, "x")


def test_factcheck_reads_only_first_top_level_link(spark):
    first = status(urls=[{"expanded_url": "https://www.snopes.com/x"}])
    second = status(urls=[{"expanded_url": "https://a.example"},
                          {"expanded_url": "https://www.snopes.com/x"}])
    entities_only = status(entities={"urls": [{"expanded_url": "https://www.snopes.com/x"}]})
    df = spark.createDataFrame([(0, i, datetime(2024, 1, 2), v)
                                for i, v in enumerate([first, second, entities_only])],
                               "topic_partition int, msg_offset bigint, received_at timestamp, "
                               "msg_value string")
    flags = [r.factchecked for r in flatten(gated_statuses(df)).orderBy("msg_offset").collect()]
    assert flags == [True, False, False]


def test_corrected_mode_keeps_quotes_and_own_repost_identity(spark):
    values = [CASES["plain_quote"][0], CASES["retweeted_quote"][0]]
    df = spark.createDataFrame([(0, i, datetime(2024, 1, 2), v) for i, v in enumerate(values)],
                               "topic_partition int, msg_offset bigint, received_at timestamp, "
                               "msg_value string")
    got = classified_messages(df, mode="corrected").orderBy("msg_offset").collect()
    assert [r.reject_reason for r in got] == [None, None]
    assert got[0].kind == "quote" and got[0].retweet_of == 200
    assert got[1].id == 1 and got[1].created_at == datetime(2024, 1, 1, 10, 0, 0)


def test_only_one_whole_object_is_valid_json(spark):
    from chorus.sources.messages import decode

    # Made-up values: blank, cut off, followed by more, and two in one.
    status = '{"id": 1, "lang": "en", "text": "a } b"}'
    values = {status: True, f"  {status}\n": True, "{}": True, "": False, "   ": False, f"{status} more": False,
              status * 2: False, f"{status}, {status}": False, "[1]": False, '{"id": 1': False, "null": False}
    rows = [(0, i, None, v) for i, v in enumerate([*values, None])]
    messages = spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, received_at timestamp, msg_value string")
    got = {r.msg_value: r.valid_json for r in decode(messages).select("msg_value", "valid_json").collect()}
    assert got == {**values, None: False}
