"""Every job with reference SQL returns exactly the rows DuckDB returns for it."""

import os

import pytest

from tests.conftest import data_root
from tests.helpers import duck, rows
from touchline import jobs
from touchline.operators.reference_sql import exact_references, reference_sql

NAMES = sorted(exact_references())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, name, folder):
    d = os.path.join(data_root(), folder)
    got = rows(getattr(jobs, name)(spark, d).collect())
    want = rows(duck(d).execute(reference_sql(name)).fetchall())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_players_within_bound(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_distinct_players(spark, d).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in duck(d).execute(reference_sql("approx_distinct_players")).fetchall()}
    assert got.keys() == want.keys()
    for k, (n_events, n_players) in want.items():
        assert got[k][0] == n_events
        assert abs(got[k][1] - n_players) <= 0.05 * n_players
