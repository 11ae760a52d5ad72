"""A small builder of hand-made CRM tables for worked examples.

Every name, date and address here is made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
from itertools import count

from campaignlens.plans.settings import CATEGORY_NAMES, Categories
from campaignlens.sources.crm import TABLE_SCHEMAS, CrmTables

# Fixed category ids of the built tables, in the order of CATEGORY_NAMES.
CATEGORY_IDS = {role: i for i, role in enumerate(CATEGORY_NAMES, start=1)}
CATEGORIES = Categories(**CATEGORY_IDS)


def ts(text: str | None) -> _dt.datetime | None:
    """A timestamp from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM'."""
    if text is None:
        return None
    return _dt.datetime.fromisoformat(text if " " in text else f"{text} 12:00")


class CrmBuilder:
    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {name: [] for name in TABLE_SCHEMAS}
        self.rows["tag_categories"] = [(i, CATEGORY_NAMES[role]) for role, i in CATEGORY_IDS.items()]
        self._ids = count(1000)

    def campaign(self, campaign_id: int, name: str) -> int:
        self.rows["campaigns"].append((campaign_id, name, ts("2024-01-01")))
        return campaign_id

    def tag(self, name: str | None, role: str) -> int:
        tag_id = next(self._ids)
        self.rows["tags"].append((tag_id, name, CATEGORY_IDS[role]))
        return tag_id

    def person(self, entity_id: int, first=None, last=None, *, interact_id=None, middle=None,
               nickname=None, suffix=None, exists: bool = True) -> int:
        if exists:
            self.rows["entities"].append(
                (entity_id, interact_id, first, middle, last, nickname, suffix, ts("2024-01-01"))
            )
        return entity_id

    def member(self, entity_id: int, campaign_id: int, added: str | None = "2024-06-01", level: int | None = 1):
        self.rows["campaigns_entities"].append((entity_id, campaign_id, ts(added), level))

    def log(self, entity_id: int, campaign_id: int, tag_id: int, created: str = "2024-08-20",
            updated: str | None = None, deleted: str | None = None, notes: tuple = ()) -> int:
        row_id = next(self._ids)
        self.rows["taggable_logbook"].append(
            (row_id, entity_id, tag_id, campaign_id, ts(created), ts(updated or created), ts(deleted), None)
        )
        for text in notes:
            self.rows["global_notes"].append((next(self._ids), row_id, text, ts(created)))
        return row_id

    def email(self, owner: int, value, status="good", created: str | None = "2024-01-01"):
        self.rows["emails"].append((next(self._ids), owner, value, status, ts(created)))

    def phone(self, owner: int, value, status="good", created: str | None = "2024-01-01"):
        self.rows["phone_numbers"].append((next(self._ids), owner, value, status, ts(created)))

    def tables(self, spark) -> CrmTables:
        frames = {
            name: spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in self.rows.items()
        }
        return CrmTables.from_frames(spark, frames)
