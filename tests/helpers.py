"""Helpers shared by the tests: DuckDB views over a table folder, row comparison."""

from __future__ import annotations

import datetime as _dt
import decimal

import duckdb

from campaignlens.sources.crm import TABLE_NAMES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per CRM table of ``folder``."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalized tuples (a multiset compare)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(got, expected, label: str = "") -> None:
    g, e = as_bag(got), as_bag(expected)
    if g != e:
        gs, es = set(g), set(e)
        raise AssertionError(
            f"{label}: {len(g)} rows vs {len(e)} expected; "
            f"only got: {sorted(gs - es, key=_key)[:3]}; only expected: {sorted(es - gs, key=_key)[:3]}"
        )


def is_sorted_nulls_last(rows, positions: list[int]) -> bool:
    """True when rows are in ascending order of the given fields, NULLs last."""

    def k(r):
        return tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in positions)

    keys = [k(r) for r in rows]
    return all(a <= b for a, b in zip(keys, keys[1:]))
