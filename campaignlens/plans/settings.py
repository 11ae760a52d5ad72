"""Report parameters, and their defaults resolved from the CRM's own tables.

Category ids differ between CRM installations, so by default they are looked
up by category name in ``tag_categories``. The default campaign is the one
with the most membership rows (ties to the smaller id), and the default
campaign list the eight largest. Every lookup is an aggregate whose result
has a fixed, small number of rows, so only those rows reach the driver.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

from pyspark.sql import functions as F

from campaignlens.sources.crm import CrmTables

# Category names in the CRM, by the role each plays in the reports.
CATEGORY_NAMES: dict[str, str] = {
    "department": "Department",
    "work_area": "Work Area",
    "classification": "Classification",
    "not_in_unit": "Not In Unit",
    "shift": "Shift",
    "subprocess": "Subprocess",
    "subprocess_area": "Subprocess Area",
    "authorization_card": "Authorization Card",
    "do_not_contact": "Do Not Contact",
    "hire_date": "Hire Date",
}

DEFAULT_CUTOFF_DATE = _dt.date(2025, 1, 6)
DEFAULT_START_DATE = _dt.date(2024, 8, 15)
DEFAULT_CAMPAIGN_COUNT = 8


@dataclass(frozen=True)
class Categories:
    """Tag category ids by role."""

    department: int
    work_area: int
    classification: int
    not_in_unit: int
    shift: int
    subprocess: int
    subprocess_area: int
    authorization_card: int
    do_not_contact: int
    hire_date: int | None = None

    def roster_dimensions(self) -> dict[str, int]:
        """The seven dimensions of the roster, in output order."""
        return {
            "department": self.department,
            "work_area": self.work_area,
            "classification": self.classification,
            "not_in_unit": self.not_in_unit,
            "shift": self.shift,
            "subprocess": self.subprocess,
            "subprocess_area": self.subprocess_area,
        }


@dataclass(frozen=True)
class ReportSettings:
    """Everything a report run needs; see ``resolve_settings`` for defaults."""

    categories: Categories
    campaign_id: int
    campaign_ids: tuple[int, ...]
    hire_date_tag_id: int | None
    cutoff_date: _dt.date = DEFAULT_CUTOFF_DATE
    start_date: _dt.date = DEFAULT_START_DATE
    as_of: _dt.date = field(default_factory=_dt.date.today)
    slots: int = 4
    excluded_level: int = 4
    bad_status: str = "bad"
    on_bad_date: str = "raise"

    def with_(self, **changes) -> "ReportSettings":
        return replace(self, **changes)


def _category_rows(t: CrmTables) -> dict[str, tuple[int, int | None]]:
    """Per wanted role: the category id and the smallest tag id in that category.

    One small query: categories are matched by trimmed, case-insensitive
    name (the smallest id wins if a name repeats) and joined to each
    category's first tag. At most one row per wanted name reaches the driver.
    """
    wanted = {v.lower(): k for k, v in CATEGORY_NAMES.items()}
    key = F.lower(F.trim("name"))
    cats = (
        t.tag_categories.where(key.isin(list(wanted)))
        .groupBy(key.alias("key"))
        .agg(F.min("id").alias("id"))
    )
    first_tags = t.tags.groupBy(F.col("tag_category_id").alias("id")).agg(F.min("id").alias("first_tag"))
    rows = cats.join(first_tags, "id", "left").collect()
    return {
        wanted[r["key"]]: (int(r["id"]), None if r["first_tag"] is None else int(r["first_tag"]))
        for r in rows
    }


def _categories_from(rows: dict[str, tuple[int, int | None]]) -> Categories:
    missing = [CATEGORY_NAMES[k] for k in CATEGORY_NAMES if k not in rows and k != "hire_date"]
    if missing:
        raise ValueError(f"tag categories not found: {', '.join(missing)}")
    return Categories(**{role: cat for role, (cat, _) in rows.items()})


def resolve_categories(t: CrmTables) -> Categories:
    """Look up category ids by (trimmed, case-insensitive) name.

    The smallest id wins if a name repeats. A missing category raises.
    """
    return _categories_from(_category_rows(t))


def largest_campaigns(t: CrmTables, n: int) -> list[int]:
    """Ids of the ``n`` campaigns with the most membership rows (ties: smaller id).

    Only campaigns present in ``campaigns`` count. Aggregation happens per
    campaign before anything is ordered, so at most ``n`` rows are collected.
    """
    counts = t.memberships.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("members"))
    known = t.campaigns.select(F.col("id").alias("campaign_id"))
    rows = (
        counts.join(known, "campaign_id", "left_semi")
        .orderBy(F.desc("members"), F.asc("campaign_id"))
        .limit(n)
        .collect()
    )
    return [int(r["campaign_id"]) for r in rows]


def hire_date_tag(t: CrmTables, hire_category_id: int | None) -> int | None:
    """The tag used for self-reported hire dates: the smallest id in that category."""
    if hire_category_id is None:
        return None
    row = t.tags.where(F.col("tag_category_id") == F.lit(hire_category_id)).agg(
        F.min("id").alias("id")
    ).first()
    return None if row is None or row["id"] is None else int(row["id"])


def resolve_settings(t: CrmTables, **overrides) -> ReportSettings:
    """Settings with every parameter not given looked up from the tables."""
    categories = overrides.pop("categories", None)
    hire_tag = overrides.pop("hire_date_tag_id", None)
    if categories is None:
        rows = _category_rows(t)
        categories = _categories_from(rows)
        if hire_tag is None and "hire_date" in rows:
            hire_tag = rows["hire_date"][1]
    elif hire_tag is None:
        hire_tag = hire_date_tag(t, categories.hire_date)
    campaign_ids = overrides.pop("campaign_ids", None)
    campaign_id = overrides.pop("campaign_id", None)
    if campaign_ids is None or campaign_id is None:
        largest = largest_campaigns(t, DEFAULT_CAMPAIGN_COUNT)
        if not largest:
            raise ValueError("no campaign has members")
        campaign_ids = campaign_ids if campaign_ids is not None else tuple(largest)
        campaign_id = campaign_id if campaign_id is not None else largest[0]
    return ReportSettings(
        categories=categories,
        campaign_id=int(campaign_id),
        campaign_ids=tuple(int(c) for c in campaign_ids),
        hire_date_tag_id=hire_tag,
        **overrides,
    )
