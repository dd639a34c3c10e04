"""The corpus pipeline's stages on small and odd documents, made up for the tests."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items; the stages read nothing else from it."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices([f"w{k}" for k in range(200)], k=40))) for i in range(90)]
    # "blorg" stands for an insult.
    labelled = [(i, text + (" blorg blorg" if i % 2 else ""), "en", "a", 1, "x") for i, text in rows]
    spark.createDataFrame([(i, 1, i % 2) for i, *_ in labelled], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", " ".join(f"item{i}" for i in range(12)))], "item_id string, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    clean = " ".join(f"c{i}" for i in range(60))
    odd = [(100, clean, None, None, None, None), (101, clean + " end", "en", None, 1, "x"), (102, None, None, None, None, None),
           (103, "", "en", "a", 0, "x"), (104, "So item0 " + " ".join(f"item{i}" for i in range(12)), "en", "a", 1, "x"),
           (105, "long " * 100_000, "en", "a", 500_000, "x"), (None, "nobody named this one", "en", "a", 1, "x")]
    spark.createDataFrame([*labelled, *odd], DOCS).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_drop_what_they_reject_and_keep_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = corpus_pipeline.new_work_dir(spark, "test")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "id"]
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = {*range(90), *range(100, 106), None}
    assert left[0] == everything - set(range(1, 90, 2))
    assert left[1] == left[0] - {101}
    assert left[2] == left[1] - {104}
    assert left[3] == left[2]


def test_every_document_left_is_packed(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()


def test_stages_accept_no_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
