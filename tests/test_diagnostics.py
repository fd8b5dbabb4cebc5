"""Diagnostics, sequences and the next-track model against plain SQL run by DuckDB."""

import pytest

from playlog.plans import diagnostics, models, sessions
from tests.helpers import assert_same, duck, duck_rows, spark_rows

CASES = [(diagnostics, n) for n in sorted(diagnostics.REFERENCE_SQL)]
CASES += [(sessions, n) for n in sorted(sessions.REFERENCE_SQL)]
CASES += [(models, n) for n in sorted(models.REFERENCE_SQL)]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, module, name, which):
    d = request.getfixturevalue(which)
    actual = spark_rows(getattr(module, name)(spark, d))
    assert_same(actual, duck_rows(duck(d), module.REFERENCE_SQL[name]))
