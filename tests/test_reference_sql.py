"""Every job with reference SQL returns exactly the rows DuckDB computes.

The SQL beside the library states each result independently of the Spark
plan, over views named like the tables. Both sides see the same files: the
regular table set and the odd one (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from campaignlens.plans import jobs
from campaignlens.plans.oracles import reference_sql, reference_sql_names
from helpers import assert_same_rows, duckdb_over, is_sorted_nulls_last

NAMES = reference_sql_names()

# Jobs whose result order is part of what they return: the sort columns.
ORDERED = {
    "sort_report": ["last_name", "first_name"],
    "fill_missing_weeks": ["week_start"],
    "card_signings_by_week": ["week_start"],
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over(odd)


def _check(spark, folder, con, name):
    df = getattr(jobs, f"run_{name}")(spark, folder)
    got = df.collect()
    expected = con.execute(reference_sql(name)).fetchall()
    assert_same_rows(got, expected, name)
    if name in ORDERED:
        positions = [df.columns.index(c) for c in ORDERED[name]]
        assert is_sorted_nulls_last(got, positions), f"{name} is not in report order"


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    _check(spark, sf001, duck_sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_tables(spark, odd, duck_odd, name):
    _check(spark, odd, duck_odd, name)
