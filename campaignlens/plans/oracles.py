"""Reference SQL (DuckDB dialect) that states what each job returns.

The SQL files beside this module are written independently of the Spark
plans, in plain joins and subqueries, over views named like the CRM tables.
They serve as executable specifications in the test suite. Every file may
use ``{{settings}}``, which expands to CTEs resolving the default parameters
the same way ``campaignlens.plans.settings`` does.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = "sql"
_SETTINGS = "settings"

def _read(name: str) -> str:
    return resources.files("campaignlens.plans").joinpath(_SQL_DIR, f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("campaignlens.plans").joinpath(_SQL_DIR)
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != _SETTINGS)


def reference_sql(name: str) -> str:
    """The reference SQL of one job, with the settings CTEs expanded."""
    return _read(name).replace("{{settings}}", _read(_SETTINGS).strip())
