"""Retention, headcounts over time, close names and replaced lists, against rows written or recomputed here.

Every name, date and address here is made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from campaignlens.plans import runs
from campaignlens.plans.history import paths_to_exit
from campaignlens.plans.matching import REFERENCES, close_name_matches, merged_people
from campaignlens.plans.settings import resolve_settings
from campaignlens.plans.storage import StoredRun, current_run, open_run, replaced_runs, stored_steps
from campaignlens.plans.support import signer_retention, work_groups_over_time
from crm_builder import CATEGORIES, CrmBuilder

DAY = _dt.timedelta(days=1)
NAMES = "id long, campaign_id long, first_name string, last_name string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_retention_counts_signers_only_while_they_are_watched(spark):
    b = CrmBuilder()
    b.campaign(1, "Mill")
    b.campaign(2, "Dock")
    card, gone = b.tag("card", "authorization_card"), b.tag("quit", "not_in_unit")
    signed = {1: "2024-09-02", 2: "2024-09-02", 3: "2024-09-02", 4: "2024-09-20", 5: "2024-09-30", 6: "2024-10-01"}
    for i, day in signed.items():
        b.person(i, f"P{i}")
        b.log(i, 1, card, notes=(day, day))
    b.log(1, 1, gone, created="2024-09-09")  # day 7: week 1
    b.log(1, 1, gone, created="2024-09-30")
    b.log(2, 1, gone, created="2024-09-02")  # the day of the card
    b.log(2, 1, gone, created="2024-09-17")  # day 15: week 3
    b.log(3, 1, gone, created="2024-09-05", deleted="2024-09-06")
    b.log(4, 2, gone, created="2024-09-25")  # another campaign
    b.log(9, 7, card, notes=("2024-09-01",))
    got = rows(signer_retention(b.tables(spark), CATEGORIES, _dt.date(2024, 9, 30)))
    # Watched days: 7 (left), 15 (left), 28, 10 and 0.
    assert [r[:4] for r in got] == [(1, 1, 4, 1), (1, 2, 3, 0), (1, 3, 2, 1), (1, 4, 1, 0)]
    assert [r[4] for r in got] == pytest.approx([3 / 4, 3 / 4, 3 / 8, 3 / 8])


def test_headcounts_equal_counting_every_monday(spark):
    pick, b = random.Random(4), CrmBuilder()
    tags = {b.tag(name, role): name for name, role in [("Day", "shift"), (None, "shift"), ("Press", "department")]}
    gone, start, log = b.tag("quit", "not_in_unit"), _dt.date(2023, 1, 4), []
    for _ in range(400):
        made = start + DAY * pick.randint(-300, 700)
        ended = None if pick.random() < 0.5 else made + DAY * pick.randint(0, 300)
        tag = pick.choice([*tags, gone])
        log.append((pick.randint(1, 30), pick.randint(1, 2), tag, made, ended))
        b.log(*log[-1][:3], created=str(made), deleted=ended and str(ended))
    as_of = start + DAY * 600

    expected, monday = set(), start - DAY * start.weekday()
    while monday <= as_of:
        held = {x[:3] for x in log if x[3] <= monday and (x[4] is None or x[4] > monday)}
        for campaign in (1, 2):
            for tag, name in tags.items():
                people = {p for p, c, g in held if (c, g) == (campaign, tag)}
                if people:
                    expected.add((monday, campaign, tag, name, len(people), sum((p, campaign, gone) not in held for p in people)))
        monday += 7 * DAY
    got = rows(work_groups_over_time(b.tables(spark), CATEGORIES, start, as_of))
    assert len(got) == len(expected) and set(got) == expected
    assert rows(work_groups_over_time(b.tables(spark), CATEGORIES, start, start - 30 * DAY)) == []


def close(a: str, b: str) -> bool:
    """Whether deleting, adding, replacing or swapping makes b of a, by trying everything."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    made = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    made |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    return b in made | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}


def test_close_names_equal_trying_every_typo(spark, tmp_path):
    pick, b = random.Random(8), CrmBuilder()
    b.campaign(1, "Mill")
    b.campaign(2, "Dock")
    known: dict = {}
    for i in range(1, 120):
        first, last = ("".join(pick.choices("abc", k=pick.randint(1, 3))) for _ in range(2))
        nickname = pick.choice([None, "".join(pick.choices("abc", k=2))])
        key, campaign = pick.choice([None, f"id{i}", f"id{i}", "shared"]), pick.randint(1, 2)
        b.person(i, first, last, interact_id=key, nickname=nickname)
        b.member(i, campaign)
        for name in (first + last, nickname and nickname + last):
            if key and name:
                known.setdefault((campaign, name), set()).add(key)
    b.person(500, "Z" * 300, "Y", interact_id="long")
    b.member(500, 1)
    known[1, "z" * 300 + "y"] = {"long"}
    names = [(i, pick.randint(1, 3), "".join(pick.choices("aBc- ", k=3)), "".join(pick.choices("abcd", k=pick.randint(0, 3)))) for i in range(300)]
    names += [(900, 1, "z" * 299, "y"), (901, 1, None, "a"), (902, 1, "-", "-")]
    expected = {}
    for i, campaign, first, last in names:
        name = "".join(c for c in f"{first}{last}".lower() if c.isalpha()) if first is not None else ""
        near = sorted(k for c, k in known if c == campaign and close(name, k))
        if name and (campaign, name) not in known and near:
            ids = set().union(*(known[campaign, k] for k in near))
            expected[i] = (name, near, len(ids), ids.pop() if len(ids) == 1 else None)
    got = close_name_matches(b.tables(spark), spark.createDataFrame(names, NAMES), stored_steps(str(tmp_path))).collect()
    assert len(got) == len(expected) > 50 and 900 in expected
    assert {r.id: (r.simplified_name, r.close_names, r.candidates, r.interact_id) for r in got} == expected


@pytest.fixture(scope="module")
def mill(spark):
    b = CrmBuilder()
    b.campaign(1, "Mill")
    b.campaign(2, "Dock")
    b.tag("hired", "hire_date")
    for i, last in enumerate(["Zorn", "Abel", None, "Moss"] * 25, 1):
        b.person(i, f"P{i}", last)
        b.member(i, 1 + i % 2)
    return b.tables(spark)


def test_every_stored_contact_file_is_in_order(mill, tmp_path):
    runs.contact_list_all_campaigns(mill, resolve_settings(mill), str(tmp_path / "lists"))
    files = list(Path(current_run(mill.spark, str(tmp_path / "lists"))).rglob("*.parquet"))
    assert len(files) >= 2
    for file in files:
        names = [(r["last_name"] is None, r["last_name"] or "", r["first_name"]) for r in pq.ParquetFile(file).read().to_pylist()]
        assert names == sorted(names)


def test_only_replaced_lists_are_deleted(spark, mill, tmp_path):
    out = str(tmp_path / "lists")
    earlier = spark.createDataFrame([(1, 2, "x"), (1, 2, "x"), (1, 900, "x"), (2, 900, "x"), (5, 901, "x")], "campaign_id long, entity_id long, last_name string")
    older = runs.store_by_campaign(spark, out, {"job": "contact_list"}, earlier, ["last_name"])
    assert rows(runs.remove_replaced_lists(older)) == [(1, 0, 3, 0), (2, 0, 1, 0), (5, 0, 1, 0)]
    columns = ["campaign_id", "entity_id", "last_name"]
    kept = rows(runs.contact_list_all_campaigns(mill, resolve_settings(mill), out).select(*columns))
    started = open_run(spark, out, {"job": "still running"})
    spark.range(1).write.parquet(started.path)
    assert replaced_runs(spark, out) == [older.path]
    foreign = StoredRun(spark, out, older.name, older.fingerprint)
    assert all(r[1] == 0 for r in rows(runs.remove_replaced_lists(foreign))) and Path(older.path).exists()

    assert rows(runs.remove_replaced_lists(older)) == [(1, 3, 50, 1), (2, 1, 50, 1), (5, 1, 0, 1)]
    assert not Path(older.path).exists() and Path(started.path).exists()
    assert rows(spark.read.parquet(current_run(spark, out)).select(*columns)) == kept
    assert rows(runs.remove_replaced_lists(older)) == [(1, 0, 50, 0), (2, 0, 50, 0)]



def test_paths_equal_trying_every_sequence(spark, tmp_path):
    pick, b = random.Random(3), CrmBuilder()
    steps = [b.tag("Pay", "shift"), b.tag("Rally", "department"), b.tag("card", "authorization_card")]
    gone, ignored = b.tag("quit", "not_in_unit"), b.tag("x", "subprocess")
    seen: dict = {}
    for person in range(60):
        days, left = [], pick.choice([None, pick.randint(2, 9)])
        for _ in range(pick.randint(1, 6)):
            days.append((pick.randint(1, 9), pick.choice(steps)))
            b.log(person, 1, days[-1][1], created=f"2024-09-0{days[-1][0]}")
        b.log(person, 1, ignored, created="2024-09-01")
        b.log(person, 1, steps[0], created="2024-09-01", deleted="2024-09-02")
        if left:
            b.log(person, 1, gone, created=f"2024-09-0{left}")
            b.log(person, 1, gone, created="2024-09-09")
        days = sorted({d for d in days if not left or d[0] < left})
        paths = {(x[1],) for x in days} | {(x[1], y[1]) for x in days for y in days if x[0] < y[0]}
        paths |= {(x[1], y[1], z[1]) for x in days for y in days for z in days if x[0] < y[0] < z[0]}
        for path in paths:
            seen.setdefault(path, [0, 0])[not left] += 1
    expected = {(*path, None, None)[:3] + (a, c, a / (a + c)) for path, (a, c) in seen.items() if a >= 2}
    categories = [CATEGORIES.shift, CATEGORIES.department, CATEGORIES.authorization_card]
    got = rows(paths_to_exit(b.tables(spark), CATEGORIES.not_in_unit, categories, stored_steps(str(tmp_path)), min_leavers=2))
    assert len(got) == len(expected) and set(got) == expected and any(r[2] for r in got)


def test_merged_people_keep_all_that_refers_to_them(spark, tmp_path):
    b = CrmBuilder()
    b.person(2, None, "Lee", interact_id="a", nickname="")
    b.person(5, "Ann", "Leigh", interact_id="a", nickname="Annie", suffix="Jr")
    b.person(7, "Bo", "Ray")
    for person in (2, 5, 5, 7, 99):
        b.member(person, 1)
    b.log(5, 1, b.tag("x", "shift"), deleted="2024-09-01")
    b.email(5, "a@x")
    b.phone(99, "555-0100")
    t, out = b.tables(spark), str(tmp_path / "merged")
    got = merged_people(t, out, stored_steps(str(tmp_path / "steps")))
    assert [tuple(r)[:7] + tuple(r)[8:] for r in got.orderBy("id").collect()] == [
        (2, "a", "Ann", None, "Lee", "", "Jr", 2, 3, 1, 1, 0), (7, None, "Bo", None, "Ray", None, None, 1, 1, 0, 0, 0),
    ]
    stored = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in ("entities", *REFERENCES)}
    assert rows(stored["entities"]) == rows(got.select(*t.entities.columns))
    assert rows(stored["campaigns_entities"].select("entity_id")) == [(2,), (2,), (2,), (7,), (99,)]
    assert rows(stored["phone_numbers"]) == rows(t.table("phone_numbers"))
    assert stored["taggable_logbook"].columns == t.table("taggable_logbook").columns
