"""Physical plan shapes that the scale of the jobs depends on."""

import re

from chorus.operators import metrics, normalize
from chorus.plans.ingest import Lookups, ingest
from chorus.sources.tables import read_table
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_scan_once_with_two_exchanges(spark):
    posts = read_table(spark, data_dir("sf0.01"), "posts")
    plan = _plan(metrics.discussion_metrics(posts))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "SinglePartition" not in plan


def test_ingest_runs_without_python_and_broadcasts_lookups(spark):
    folder = data_dir("sf0.01")
    stored, rejects = ingest(read_table(spark, folder, "status_messages"), Lookups.from_folder(spark, folder),
                             materialize=False)
    for plan in map(_plan, (stored, rejects)):
        for python_step in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow"):
            assert python_step not in plan
    assert "BroadcastHashJoin" in _plan(stored)


def test_filters_dont_copy_the_parser(spark):
    messages = read_table(spark, data_dir("sf0.01"), "status_messages")
    for df in (normalize.rejected_statuses(messages), normalize.normalize_statuses(messages)):
        assert _plan(df).count("from_json(") == 1
