"""Queries over the raw message stream against their reference SQL."""

import pytest

from chorus.operators import sql as reference_sql
from chorus.operators.sql import statuses
from chorus.plans import stream_jobs
from tests.helpers import assert_same_bag, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(statuses.QUERIES))
def test_stream_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(stream_jobs, name)(spark, folder)
    n = assert_same_bag(df, reference_sql.load(name), folder)
    assert n > 0
