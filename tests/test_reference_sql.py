"""Each job that plain SQL can state matches its DuckDB reference statement."""

import pytest

from farebox.jobs import clusters, loads, quality, reference_sql, reports
from tests.compare import duckdb_rows, same_rows
from tests.conftest import feed

JOB_MODULES = [reports, quality, loads, clusters]


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference(spark, name, scale):
    folder = feed(scale)
    df = _job(name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(folder, reference_sql.BY_QUERY[name])
    assert df.columns == cols
    ok, why = same_rows(rows, expected)
    assert ok, why
