"""Tables that grow with the messages don't pass through the driver."""

import pytest

from chorus.operators.discussed import discussed_posts
from chorus.plans import enrich_jobs
from chorus.plans.ingest import Lookups, ingest
from chorus.sources.tables import read_table
from tests.helpers import data_dir

JOBS = {
    "ingest": lambda spark, folder: ingest(read_table(spark, folder, "status_messages"), Lookups.from_folder(spark, folder))[0],
    "discussed_posts": lambda spark, folder: discussed_posts(read_table(spark, folder, "status_messages")),
    "extract_keywords_tagged": enrich_jobs.extract_keywords_tagged,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_joins_by_message_or_post_are_shuffled(spark, name):
    df = JOBS[name](spark, data_dir("sf0.01"))
    assert df.collect()
    joins = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line]
    by_key = [line for line in joins if "Join [topic_partition" in line or "Join [original" in line]
    assert by_key and not any("Broadcast" in line for line in by_key)
