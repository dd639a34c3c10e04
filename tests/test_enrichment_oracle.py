"""Places, keywords, sentiment and ingest against their reference SQL."""

import pytest

from chorus.operators import sql as reference_sql
from chorus.operators.sql import enrichment
from chorus.plans import enrich_jobs, stream_runs
from tests.helpers import assert_same_bag, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(enrichment.QUERIES))
def test_enrichment_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    module = enrich_jobs if hasattr(enrich_jobs, name) else stream_runs
    df = getattr(module, name)(spark, folder)
    n = assert_same_bag(df, reference_sql.load(name), folder)
    assert n > 0
