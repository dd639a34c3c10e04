"""The whole run as one job: results, forced stops, classifiers and resolvers."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from chorus.operators import sql as reference_sql
from chorus.operators.geo import distinct_locations, status_locations, unplaced_locations
from chorus.operators.metrics import discussion_metrics
from chorus.plans import stream_runs
from chorus.plans.ingest import Lookups, ingest
from chorus.sources.tables import read_table
from chorus.streaming.addresses import AddressBook, table_resolver
from chorus.streaming.monitor import DiscussionMonitor
from tests.helpers import assert_same_bag, data_dir, normalise


def _work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_metrics_of_the_stream_equal_the_batch_definition(spark):
    folder = data_dir("odd")
    assert assert_same_bag(stream_runs.monitor_discussions(spark, folder), reference_sql.load("monitor_discussions"), folder) > 0


def test_stops_between_any_two_writes_lose_nothing(spark, monkeypatch):
    folder, work = data_dir("odd"), _work()
    messages = read_table(spark, folder, "status_messages").where("topic_partition < 2")
    batches = [messages.where("msg_offset % 3 = 0").cache(), messages.where("msg_offset % 3 > 0").cache()]
    lookups = Lookups.from_folder(spark, folder)
    write, left = DataFrameWriter.parquet, [0]

    def stopping(self, *args, **kwargs):
        if not left[0]:
            raise InterruptedError
        left[0] -= 1
        write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    for number, batch in enumerate(batches):
        # Each attempt gets one write further than the last, then the job starts anew.
        for allowed in range(50):
            left[0] = allowed if number else 50
            try:
                DiscussionMonitor(spark, work, lookups, resolver_factory=table_resolver(lookups.geocodes)).apply(batch, number)
                break
            except InterruptedError:
                assert number == 1
    assert allowed > 5
    monkeypatch.undo()
    monitor = DiscussionMonitor(spark, work, lookups)
    stored, rejected = ingest(messages, lookups)
    assert normalise(map(tuple, monitor.metrics().collect())) == normalise(map(tuple, discussion_metrics(stored).collect()))
    assert sorted(map(tuple, monitor.rejects().collect()), key=str) == sorted(map(tuple, rejected.collect()), key=str)


def test_the_classifier_gets_texts_with_their_language(spark):
    def factory():
        return lambda texts, langs: [0.9 if lang == "en" else 0.1 for lang in langs]

    folder = data_dir("odd")
    messages = read_table(spark, folder, "status_messages").where("topic_partition = 0")
    monitor = DiscussionMonitor(spark, _work(), Lookups.from_folder(spark, folder), classifier_factory=factory)
    monitor.apply(messages, 0)
    found = spark.read.parquet(monitor.posts_path).select("lang", "text", "positive_score").distinct().collect()
    assert {(r.lang == "en", r.positive_score) for r in found if r.text != "RT"} == {(True, 0.9), (False, 0.1)}
    assert {r.positive_score for r in found if r.text == "RT"} == {None}


def test_each_address_is_asked_once_and_failures_are_kept(spark):
    work = _work()
    log = os.path.join(work, "calls")

    def factory():
        def resolve(address):
            with open(log, "a") as file:
                file.write(address + "\n")
            if address == "broken":
                raise TimeoutError("no answer")
            return None if address == "nowhere" else (1.5, 2.5, "xx")
        return resolve

    book = AddressBook(spark, f"{work}/answers", factory, calls=2)
    batches = [["a", "broken", "a", None], ["broken", "b", "a"], ["nowhere", "b"], [], ["nowhere"]]
    for number, names in enumerate(batches):
        book.ask(spark.createDataFrame([(n,) for n in names], "location string"), number, F.lit(f"2026-01-0{number + 1}").cast("date"))
        # The batch is repeated.
        book.ask(spark.createDataFrame([(n,) for n in names], "location string"), number)
    with open(log) as file:
        assert Counter(file.read().split()) == Counter(["a", "broken", "b", "nowhere"])
    found = {r.location: (r.lat, r.lon, r.code, r.asked_on.day) for r in book.answers().collect()}
    assert found == {"a": (1.5, 2.5, "xx", 1), "broken": (None, None, None, 1), "b": (1.5, 2.5, "xx", 2), "nowhere": (None, None, None, 3)}


def test_addresses_of_the_log_are_asked_for_on_their_first_day(spark):
    folder = data_dir("odd")
    messages, gazetteer = read_table(spark, folder, "status_messages"), read_table(spark, folder, "gazetteer")
    found = {r.location: r for r in stream_runs.resolve_addresses(spark, folder).collect()}
    located = status_locations(messages, "received_at")
    unplaced = {r[0] for r in unplaced_locations(distinct_locations(located), gazetteer).collect()}
    first = {r[0]: r[1].date() for r in located.groupBy("location").agg(F.min("received_at")).collect()}
    answers = {r.location: (r.lat, r.lon, r.code) for r in read_table(spark, folder, "geocodes").collect()}
    assert set(found) == unplaced and len(unplaced) > 20
    for location, row in found.items():
        assert row.asked_on == first[location]
        assert (row.lat, row.lon, row.code) == answers.get(location, (None, None, None))


def test_large_tables_are_no_resolver_in_memory(spark, monkeypatch):
    monkeypatch.setattr("chorus.streaming.addresses.fits_broadcast", lambda df: False)
    with pytest.raises(ValueError):
        table_resolver(spark.createDataFrame([], "location string, lat double, lon double, code string"))
