"""Each job against an independently written DuckDB query (expected SQL) over the same tables."""

from __future__ import annotations

import importlib.resources

import pytest

from tests.support import assert_same, data_dir, duck, expected_sql
from tokodata import jobs

NAMES = sorted(
    p.name[:-4]
    for p in (importlib.resources.files("tokodata.operators") / "sql").iterdir()
    if p.name.endswith(".sql")
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    location = data_dir(request.param)
    return location, duck(location)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, scale, name):
    location, con = scale
    assert_same(getattr(jobs, name)(spark, location), con, expected_sql(name))
