"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from chorus.llm import (caps, decontaminate, minhash, packing, passages, quality, secrets, toxicity, urlfilter, warc)

DOCS = "doc_id bigint, text string, id string, source string, n_chars bigint"


def _docs(spark, texts):
    """Rows with an extra column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, "x", "a/b.txt", len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    made = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 120))) for _ in range(60)]
    near = [t.replace("w1 ", "v ") for t in made[:20]]
    shared = made[5] + "\n" + made[6]
    return [*made, *near, made[0], made[0].upper(), None, "", "  \n", "one", "One", shared, "a " * 70, " ".join(vocabulary * 20)]


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    label = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = minhash.near_duplicates(_docs(spark, texts), shingle_words=2).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_among_texts_with_shared_boilerplate(spark):
    # Made-up texts: two of a pair share 90 of 100 words, all others 87.
    texts = [" ".join([*(f"all{k}" for k in range(87)), *(f"pair{i // 2}x{k}" for k in range(3)),
                       *(f"own{i}x{k}" for k in range(10))]) for i in range(2000)]
    got = minhash.near_duplicates(_docs(spark, texts), shingle_words=1).collect()
    assert {r.id: r.component_id for r in got} == {i: i - i % 2 for i in range(2000)}


def test_repeated_passages_equal_brute_force(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = passages.remove_repeated(_docs(spark, texts)).collect()
    assert {r.id: (r.n_words, r.n_removed, r.text) for r in got} == expected


def test_texts_around_a_common_phrase_are_spread(spark):
    # Made-up texts: one phrase in other surroundings each time, some of them twice.
    phrase = " ".join(f"p{k}" for k in range(15))
    texts = [" ".join([*(f"a{i}x{k}" for k in range(12)), phrase, *(f"b{i}x{k}" for k in range(12))]) for i in range(6000)]
    docs = _docs(spark, [*texts, *texts[:50], f"new {texts[7]} new"])
    shards = passages._snippets(docs.selectExpr("doc_id AS id", "text"), 20).groupBy("shard")
    assert shards.agg({"snippet": "approx_count_distinct"}).toDF("shard", "n").where("n > 4500").count() == 0
    got = {r.id: r.n_removed for r in passages.remove_repeated(docs).collect()}
    assert got == dict.fromkeys(range(6000), 0) | dict.fromkeys(range(6000, 6051), 39)


def test_contamination_finds_windows_and_short_items(spark):
    item = " ".join(f"q{i}" for i in range(12))
    docs = _docs(spark, [f"So: {item.upper()}!", " ".join(item.split()[:9]), "x One-two, y", None, "", "one"])
    items = spark.createDataFrame([(7, item), (7, item), (8, "one two"), (9, None), (10, "--")], "item_id int, text string")
    got = {r.id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.contamination(docs, items).collect()}
    assert got == {0: (13, 12, ["7"]), 1: (9, 0, []), 2: (4, 2, ["8"]), 3: (0, 0, []), 4: (0, 0, []), 5: (1, 0, [])}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 24))
    rows = [*base, *(base[:15] + 0.15 * rng.normal(size=(15, 24))), base[0], 2 * base[1]]
    vectors = [list(map(float, r)) for r in rows] + [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24]
    x = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    linked = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    got = {r.id: r for r in caps.near_vectors(df).collect()}
    assert [got[i].n_links for i in range(len(vectors))] == [*linked.sum(axis=1), 0, 0, 0, 0, 0]
    assert all(got[i].component_id <= min(np.flatnonzero(linked[i]), default=i) for i in range(len(x)))


def test_packing_keeps_every_token(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [*texts, "don't  stop\n\n now  x \t", " lead", "trail ", "a <|endoftext|> b", "é　中文 12345"]
    got = packing.pack(_docs(spark, odd), path, length=64).orderBy("id", "piece").collect()
    for i, encoded in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in odd], add_special_tokens=False)):
        ids, at = np.array([*encoded.ids, 0], "<u4"), 0
        for row in (r for r in got if r.id == i):
            assert row.start == at and row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    filled = {}
    for row in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64


def test_local_search_empties_a_bin():
    lengths = [6, 3, 5, 4, 1, 1]
    bins = packing.improve([[0, 1], [2, 3], [4, 5]], lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(6)) and len(bins) == 2


def test_neutral_mentions_of_a_group_are_not_toxic():
    # Made-up training texts: one group is insulted more often than another.
    rng = random.Random(1)
    filler = [f"word{i}" for i in range(50)]
    texts, labels = [], []
    for i in range(400):
        toxic = i % 2
        group = "muslims" if rng.random() < (0.9 if toxic else 0.1) else "christians"
        insult = ["blorg"] if toxic and rng.random() < 0.8 else []
        texts.append(" ".join([group, *rng.choices(filler, k=8), *insult]))
        labels.append(toxic)
    fair = toxicity.score(toxicity.fit(texts, np.array(labels, float)), ["muslims word1", "christians word1", None])
    plain = toxicity.score(toxicity.fit(texts, np.array(labels, float), penalty=0), ["muslims word1", "christians word1"])
    assert abs(fair[0] - fair[1]) < 0.1 < plain[0] - plain[1]
    assert 0 <= fair[2] <= 1


def test_classifiers_accept_missing_labels(spark):
    docs = _docs(spark, ["a b", None, ""])
    none = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert {r.score for r in toxicity.toxicity_scores(docs, none).collect()} == {0.5}
    assert {r.score for r in quality.quality_scores(docs, none).collect()} == {0.5}


def test_quality_scores_are_finite_for_odd_texts():
    # Made-up texts.
    cases = [(f"{a} {b} filler", float(a != "up" and b == "in" or a == "up" and b != "in"))
             for a in ("up", "down") for b in ("in", "out")] * 60
    texts, labels = [c[0] for c in cases], np.array([c[1] for c in cases])
    extra = ["up " * 3] * 40
    model = quality.fit([*texts, *extra], [None] * 280, np.concatenate([labels, np.ones(40)]))
    assert np.isfinite(quality.score(model, [*texts, None, ""], [None] * 242)).all()


def test_secrets_are_told_from_numbers_and_redacted(spark):
    # Made-up credentials.
    rng = random.Random(2)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(30)]
    docs = _docs(spark, [*(f'the token = "{k}" here' for k in keys), *(f"card {10 ** 15 + i} paid" for i in range(30)), None, ""])
    found = secrets.find_secrets(docs)
    assert {r.candidate for r in found.where("is_secret").collect()} == set(keys)
    clean = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert clean[0] == 'the token = "[SECRET]" here' and clean[30] == f"card {10 ** 15} paid" and clean[60] is None


def test_whole_secrets_are_found_with_and_without_digits(spark):
    # Made-up credentials.
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    long = "".join(rng.choices(letters + "0123456789", k=1600))
    late = "".join(rng.choices(letters, k=100)) + "7"
    issued, plain = "AKIA" + "".join(rng.choices(letters, k=16)), "".join(rng.choices(letters, k=24))
    docs = _docs(spark, [f'key "{long}" end', f"see {late} end", f"see {issued} end", f"AWS_ACCESS_KEY_ID={issued}",
                         f'password = "{plain}"', f"see {plain} end"])
    found = secrets.candidates(docs)
    assert {(r.id, r.candidate) for r in found.collect()} == {
        (0, long), (1, late), (2, issued), (3, issued), (4, plain)}
    clean = secrets.redact(docs, found.selectExpr("id", "candidate", "true AS is_secret"))
    assert {r.doc_id: r.text for r in clean.collect()}[0] == 'key "[SECRET]" end'


def test_the_longest_rule_decides(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    urls = {"http://B.a.ORG/xy?q": ("b.a.org", "/xy", "a.org/x", "block"), "http://a.org/y#/x": ("a.org", "/y", "org/", "allow"),
            "http://ba.org/x": ("ba.org", "/x", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"),
            "a.org/x": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.id: tuple(r)[1:] for r in urlfilter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert urlfilter.judge_urls(pages, rules.where("false")).where("verdict = 'allow'").count() == len(urls)


def test_archives_give_back_what_was_written(spark):
    import base64

    rows = [(1, "http://a.org/1", "same"), (2, "http://a.org/1", "same"), (3, None, None), (4, "x\r\ny: z", "é\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    archives = warc.write_archives(pages, "2026-01-01T00:00:00Z")
    got = {r.id: tuple(r)[1:] for r in warc.read_archives(archives).collect()}
    for page, _, html in rows:
        raw = (html or "").encode()
        refers = 2 if page == 1 else None
        assert got[page] == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                             "revisit" if refers else "response", refers)
    lookup = warc.Lookup(archives)
    assert {(r[0], r[5]) for r in lookup("http://a.org/1")} == {(1, b""), (2, b"same")}
    assert lookup("http://a.org/2") == []


def test_empty_tables_give_empty_results(spark):
    empty = _docs(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id int, text string")
    assert minhash.near_duplicates(empty).count() == 0
    assert passages.remove_repeated(empty).count() == 0
    assert decontaminate.contamination(empty, items).count() == 0
    assert secrets.find_secrets(empty).count() == 0
