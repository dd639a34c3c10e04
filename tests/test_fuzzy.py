"""Jaro scores on known pairs, and the fuzzy join against a brute-force join."""

import pytest

from chorus.functions.jaro import with_jaro
from chorus.operators.fuzzy import similarity_join
from chorus.plans import enrich_jobs
from tests.helpers import data_dir


def brute_jaro(a: str, b: str, standard: bool) -> float:
    """Jaro written directly from its definition, for checking."""
    a, b = list(a), list(b)
    if not a and not b:
        return 1.0
    d = max(len(a), len(b)) // 2 - 1
    if standard:
        d = max(d, 0)
    used = [False] * len(b)
    ma = []
    for i, ch in enumerate(a):
        for j in range(max(0, i - d), min(i + d + 1, len(b))):
            if not used[j] and b[j] == ch:
                used[j] = True
                ma.append(i)
                break
    m = len(ma)
    if m == 0:
        return 0.0
    mb = [j for j, u in enumerate(used) if u]
    t = sum(a[x] != b[y] for x, y in zip(ma, mb))
    if standard:
        t = t / 2
    return (m / len(a) + m / len(b) + (m - t) / m) / 3


CASES = [("MARTHA", "MARHTA"), ("DIXON", "DICKSONX"), ("a", "a"), ("ab", "ba"),
         ("", "abc"), ("", ""), ("москва", "моксва"), ("🇪🇸x", "🇪🇸"), ("abcd", "abdc")]


@pytest.mark.parametrize("variant", ["standard", "original"])
def test_jaro_expression_matches_definition(spark, variant):
    df = spark.createDataFrame(CASES, "a string, b string")
    got = with_jaro(df, "a", "b", "s", variant).collect()
    for r in got:
        assert r.s == pytest.approx(brute_jaro(r.a, r.b, variant == "standard")), (r.a, r.b)


def test_known_values(spark):
    df = spark.createDataFrame([("MARTHA", "MARHTA"), ("a", "a")], "a string, b string")
    ref = [r.s for r in with_jaro(df, "a", "b", "s", "original").collect()]
    std = [r.s for r in with_jaro(df, "a", "b", "s", "standard").collect()]
    assert ref == pytest.approx([0.888889, 0.0], abs=1e-6)
    assert std == pytest.approx([0.944444, 1.0], abs=1e-6)


def _brute_pairs(left, right, threshold, standard):
    return sorted((a, b) for a in set(left) for b in set(right)
                  if brute_jaro(a, b, standard) >= threshold - 1e-12)


@pytest.mark.parametrize("variant", ["standard", "original"])
@pytest.mark.parametrize("threshold", [0.95, 0.9, 0.85, 0.7, 0.5])
def test_join_equals_brute_force_on_small_sets(spark, variant, threshold):
    left = ["paris", "pariss", "londn", "berlin", "brelin", "x", "", "ab", "москва", "abcdefghij", "aab"]
    right = ["paris", "london", "berlin", "moskva", "москва", "a", "", "ba", "x", "abcdefg", "aaab"]
    got = similarity_join(spark.createDataFrame([(s,) for s in left], "s string"),
                          spark.createDataFrame([(s,) for s in right], "s string"),
                          threshold, variant)
    pairs = sorted((r.left_token, r.right_token) for r in got.collect())
    assert pairs == _brute_pairs(left, right, threshold, variant == "standard")


@pytest.mark.parametrize("name,standard", [("jaro_similarity_join", False),
                                           ("jaro_similarity_join_standard", True)])
def test_location_join_equals_brute_force(spark, name, standard):
    folder = data_dir("sf0.01")
    left = [r.s for r in enrich_jobs._unmatched_location_tokens(spark, folder).collect()]
    right = [r.token for r in spark.read.parquet(f"{folder}/gazetteer.parquet")
             .select("token").distinct().collect()]
    got = getattr(enrich_jobs, name)(spark, folder).collect()
    pairs = sorted((r.left_token, r.right_token) for r in got)
    assert pairs == _brute_pairs(left, right, 0.85, standard)
    for r in got:
        assert r.score == pytest.approx(brute_jaro(r.left_token, r.right_token, standard))
