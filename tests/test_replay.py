"""Replaying stored tables as batches."""

from pyspark.sql import functions as F

from chorus.plans import stream_runs
from chorus.sources.tables import read_table
from tests.helpers import data_dir


def test_each_arrival_batch_reads_its_own_files_only(spark, monkeypatch):
    monkeypatch.setattr(stream_runs, "FILE_ROWS", 400)
    folder = data_dir("sf0.01")
    messages = read_table(spark, folder, "status_messages")
    batches = stream_runs._arrivals(spark, folder)
    files = [{r[0] for r in batch.select(F.input_file_name()).distinct().collect()} for batch in batches]
    assert len(batches) == 6 and sum(map(len, files)) == len(set().union(*files))
    spans = [batch.selectExpr("min(received_at)", "max(received_at)", "count(*)").first() for batch in batches]
    assert all(earlier[1] < later[0] for earlier, later in zip(spans, spans[1:]))
    assert sum(rows for *_, rows in spans) == messages.count()


def test_a_longer_log_has_larger_batches_before_it_has_more():
    batches = {files: -(-files // stream_runs._batch_files(files)) for files in (2, 10, 100, 250, 600)}
    assert batches == {2: 2, 10: 10, 100: 10, 250: 10, 600: 24}
