"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from strideline.operators.sql import available, reference_sql
from strideline.plans import reports, runs
from tests.compare import assert_same


def job(name):
    return getattr(runs, name, None) or getattr(reports, name, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if job(n) is not None])
def test_matches_reference(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    assert_same(job(name)(spark, root), root, reference_sql(name))
