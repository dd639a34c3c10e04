"""Fact-checking sources and the link tests built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL fragments of fact-checking sources, matched as case-sensitive
# substrings (the seventh keeps the known missing first letter, which still
# matches as a substring).
FACTCHECK_FRAGMENTS = [
    "politifact.com",
    "factcheck.org",
    "flackcheck.org",
    "opensecrets.org",
    "washingtonpost.com/news/fact-checker/",
    "snopes.com",
    "eporterslab.org/fact-checking",
    "ifcncodeofprinciples",
    "sciencefeedback.co",
    "climatefeedback.org",
    "healthfeedback.org",
]


def points_at_factchecker(url: Column, fragments: list[str] | None = None) -> Column:
    """True when the URL contains any fragment; NULL URL gives false."""
    frags = fragments or FACTCHECK_FRAGMENTS
    test = F.lit(False)
    for frag in frags:
        test = test | url.contains(F.lit(frag))
    return F.coalesce(test, F.lit(False))


def any_link_points_at_factchecker(url_lists: list[Column],
                                   fragments: list[str] | None = None) -> Column:
    """True when any expanded_url of any of the URL lists matches."""
    tests = [
        F.coalesce(F.exists(lst, lambda u: points_at_factchecker(u["expanded_url"], fragments)),
                   F.lit(False))
        for lst in url_lists
    ]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
