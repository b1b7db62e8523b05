"""Every query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from dockmart import jobs
from dockmart.sql import reference_sql
from tests.compare import diff, duck, rows_of

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    result = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duck(tables_dir, reference_sql()[name])
    assert result.columns == cols
    got = rows_of(result.collect())
    want = rows_of(expected)
    assert len(got) == len(want), diff(got, want)
    assert got == want, diff(got, want)
