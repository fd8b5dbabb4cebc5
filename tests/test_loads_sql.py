"""Loads and streamed totals against plain SQL run by DuckDB over the given tables."""

import pytest

from playlog.plans import ingest, streams
from tests.helpers import assert_same, duck, duck_rows, spark_rows

CASES = [(ingest, n) for n in sorted(ingest.REFERENCE_SQL)] + [(streams, n) for n in sorted(streams.REFERENCE_SQL)]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_matches_sql(spark, request, module, name, which):
    d = request.getfixturevalue(which)
    actual = spark_rows(getattr(module, name)(spark, d))
    assert_same(actual, duck_rows(duck(d), module.REFERENCE_SQL[name]))
