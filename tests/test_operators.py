"""Operators checked against brute-force Python on small built tables.

Random rows are seeded, so every run sees the same data; the generators
deliberately produce NULLs, repeated values, odd status spellings and ties.
"""

from __future__ import annotations

import datetime as _dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campaignlens.operators import contacts as contact_ops
from campaignlens.operators import names as name_ops
from campaignlens.operators import tags as tag_ops
from campaignlens.operators import timeline as time_ops
from campaignlens.operators.members import suppress_tagged
from campaignlens.sources.crm import CrmTables
from helpers import assert_same_rows

T0 = _dt.datetime(2024, 8, 1)


def _contact_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    values = ["a@x.org", "A@x.org", "a@x.org ", "b@y.com", "", None, "c@z.net", "n/a"]
    statuses = ["good", "bad", "Bad", "bad ", "unknown", None]
    rows = []
    for i in range(n):
        ts = None if rnd.random() < 0.15 else T0 + _dt.timedelta(days=rnd.randint(0, 5))
        rows.append((i, rnd.randint(1, 25), rnd.choice(values), rnd.choice(statuses), ts))
    return rows


def _brute_slots(rows, members, slots, bad="bad"):
    seen = defaultdict(list)
    for _, owner, value, status, ts in rows:
        if owner in members and status is not None and status != bad:
            seen[(owner, value)].append(ts)
    per_owner = defaultdict(list)
    for (owner, value), times in seen.items():
        present = [t for t in times if t is not None]
        per_owner[owner].append((value, max(present) if present else None))

    def order(item):
        value, last = item
        return (last is not None, -(last.timestamp()) if last else 0, value is None, value or "")

    out = []
    for owner, items in per_owner.items():
        ranked = sorted(items, key=order)[:slots]
        vals = [v for v, _ in ranked] + [None] * (slots - len(ranked))
        out.append((owner, *vals))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_contact_slots_match_brute_force(spark, seed):
    rows = _contact_rows(seed)
    contacts = spark.createDataFrame(
        rows, "id BIGINT, owner_id BIGINT, email STRING, status STRING, created_at TIMESTAMP_NTZ"
    )
    members = set(range(1, 25, 2)) | {99}
    member_df = spark.createDataFrame([(m,) for m in sorted(members)], "entity_id BIGINT")
    got = contact_ops.contact_slots(contacts, member_df, "email", "email", 4).collect()
    assert_same_rows(got, _brute_slots(rows, members, 4), "contact slots")


def test_rank_by_recency_puts_null_times_first_and_breaks_ties_by_value(spark):
    rows = [
        (1, 1, "b", "good", T0),
        (2, 1, "a", "good", T0),
        (3, 1, "z", "good", None),
        (4, 1, None, "good", T0),
        (5, 1, "c", "good", T0 + _dt.timedelta(days=1)),
        (6, 1, "c", "bad", T0 + _dt.timedelta(days=9)),
    ]
    contacts = spark.createDataFrame(
        rows, "id BIGINT, owner_id BIGINT, email STRING, status STRING, created_at TIMESTAMP_NTZ"
    )
    ranked = contact_ops.rank_by_recency(contact_ops.distinct_contacts(contacts, "email"), "email")
    got = [(r["email"], r["rn"]) for r in ranked.orderBy("rn").collect()]
    assert got == [("z", 1), ("c", 2), ("a", 3), ("b", 4), (None, 5)]


def _variant_rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    ids = ["id-1", "id-2", "id-3", None]
    firsts = ["Ann", "ann ", "ANN", "", None, "José", "Bo"]
    lasts = ["Lee", "lee", None, "O'Hara", "李"]
    nicks = [None, None, "Annie", "", "ANN"]
    suffixes = [None, "Jr.", "jr", "II", ""]
    return [
        (rnd.choice(ids), rnd.choice(firsts), rnd.choice(lasts), rnd.choice(nicks), rnd.choice(suffixes))
        for _ in range(n)
    ]


def _norm(s):
    return "".join(ch for ch in s.strip().lower() if "a" <= ch <= "z")


def _brute_name_index(rows):
    best = {}
    for interact_id, first, last, nick, suffix in rows:
        forms = [(1, [first, last]), (2, [nick, last]), (3, [first, last, suffix]), (4, [nick, last, suffix])]
        for priority, parts in forms:
            if any(p is None for p in parts):
                continue
            key = "".join(_norm(p) for p in parts)
            if key == "":
                continue
            cand = (priority, " ".join(parts))
            k = (interact_id, key)
            if k not in best or cand < best[k]:
                best[k] = cand
    counts = defaultdict(int)
    for interact_id, _ in best:
        counts[interact_id] += 1
    return [
        (iid, key, prio, name_key, counts[iid]) for (iid, key), (prio, name_key) in best.items()
    ]


@pytest.mark.parametrize("seed", [4, 5])
def test_name_dedupe_matches_brute_force(spark, seed):
    rows = _variant_rows(seed)
    members = spark.createDataFrame(
        rows, "interact_id STRING, first_name STRING, last_name STRING, nickname STRING, suffix STRING"
    )
    deduped = name_ops.dedupe_by_priority(name_ops.name_variants(members))
    counted = name_ops.with_partition_count(deduped)
    got = counted.select("interact_id", "simplified_name", "priority", "name_key", "abid_count").collect()
    assert_same_rows(got, _brute_name_index(rows), "name index")


def test_key_counts_per_campaign_count_missing_ids_as_one_id(spark):
    rows = [
        (1, "a", "x"), (1, "a", "y"), (1, None, "x"), (1, None, "y"), (1, None, "z"),
        (2, "a", "x"), (2, None, "x"), (3, "b", "x"),
    ]
    deduped = spark.createDataFrame(rows, "campaign_id BIGINT, interact_id STRING, simplified_name STRING")
    got = name_ops.with_partition_count(deduped, keys=["campaign_id"]).collect()
    expected = [
        (1, "a", "x", 2), (1, "a", "y", 2), (1, None, "x", 3), (1, None, "y", 3), (1, None, "z", 3),
        (2, "a", "x", 1), (2, None, "x", 1), (3, "b", "x", 1),
    ]
    assert_same_rows(got, expected, "key counts per campaign")


def _exit_rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    base = _dt.date(2024, 8, 12)
    rows = []
    for i in range(n):
        exit_date = base + _dt.timedelta(days=rnd.randint(0, 40))
        card = None if rnd.random() < 0.4 else base + _dt.timedelta(days=rnd.randint(0, 40))
        rows.append((i, rnd.randint(1, 30), exit_date, card))
    return rows


@pytest.mark.parametrize("seed", [6, 7])
def test_weekly_exits_by_class_match_brute_force(spark, seed):
    rows = _exit_rows(seed)
    df = spark.createDataFrame(rows, "logbook_id BIGINT, taggable_id BIGINT, exit_date DATE, card_signing_date DATE")
    df = df.withColumn("week_start", F.trunc("exit_date", "week"))
    got = time_ops.weekly_exits_by_class(df).collect()
    signed, other = defaultdict(set), defaultdict(set)
    for _, person, exit_date, card in rows:
        week = exit_date - _dt.timedelta(days=exit_date.weekday())
        (signed if card is not None and exit_date > card else other)[week].add(person)
    weeks = set(signed) | set(other)
    expected = [(w, len(signed[w]), len(other[w])) for w in weeks]
    assert_same_rows(got, expected, "weekly exits by class")


def test_attach_tag_dimensions_keeps_every_combination(spark):
    ts = _dt.datetime(2024, 9, 2)
    tags = spark.createDataFrame(
        [(1, "Pack", 1), (2, "Ship", 1), (3, None, 1), (4, "Day", 2), (5, "Night", 2), (6, "Issue", 3)],
        "id BIGINT, name STRING, tag_category_id BIGINT",
    )
    logbook = spark.createDataFrame(
        [
            (1, 10, 1, 1, ts, ts, None), (2, 10, 2, 1, ts, ts, None), (3, 12, 3, 1, ts, ts, None),
            (4, 11, 1, 2, ts, ts, None), (5, 10, 4, 1, ts, _dt.datetime(2024, 9, 5), None),
            (6, 10, 5, 1, ts, _dt.datetime(2024, 9, 6), None), (7, 10, 4, 1, ts, _dt.datetime(2024, 9, 7), None),
            (8, 11, 6, 1, ts, ts, None), (9, 11, 4, 1, ts, ts, ts), (10, 11, 99, 1, ts, ts, None),
        ],
        "id BIGINT, taggable_id BIGINT, tag_id BIGINT, campaign_id BIGINT, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ",
    ).withColumn("created_by", F.lit(None).cast("bigint"))
    t = CrmTables.from_frames(spark, {"tags": tags, "taggable_logbook": logbook})
    members = spark.createDataFrame([(1, 10), (1, 11), (1, 12)], "campaign_id BIGINT, entity_id BIGINT")
    dims = {"department": tag_ops.Dimension(1), "shift": tag_ops.Dimension(2, {"updated_at": "shift_at"})}
    values = tag_ops.dimension_values(t, 1, dims)
    got = tag_ops.attach_tag_dimensions(members, values, dims).select(
        "campaign_id", "entity_id", "department", "shift", F.dayofmonth("shift_at")
    ).collect()
    # The rows a chain of left joins on (campaign, person) gives, by hand: the
    # deleted row, the other campaign, the unknown tag and category 3 are out.
    assert_same_rows(
        got,
        [
            (1, 10, "Pack", "Day", 5), (1, 10, "Pack", "Night", 6), (1, 10, "Pack", "Day", 7),
            (1, 10, "Ship", "Day", 5), (1, 10, "Ship", "Night", 6), (1, 10, "Ship", "Day", 7),
            (1, 11, None, None, None),
            (1, 12, None, None, None),
        ],
        "tag dimensions",
    )


def test_tags_logged_many_times_collapse_but_keep_every_row(spark):
    tags = spark.createDataFrame(
        [(1, "Pack", 1), (2, None, 1), (4, "Gone", 2)], "id BIGINT, name STRING, tag_category_id BIGINT"
    )
    # Person 10 has "Pack" logged 5000 times (more than one repeat block), a
    # NULL-named tag twice and two exits on one day at different times.
    morning, evening = _dt.datetime(2024, 9, 5, 8), _dt.datetime(2024, 9, 5, 20)
    rows = [(i, 10, 1, 1, T0, T0, None) for i in range(5000)]
    rows += [(6000, 10, 2, 1, T0, T0, None), (6001, 10, 2, 1, T0, T0, None)]
    rows += [(7000, 10, 4, 1, T0, morning, None), (7001, 10, 4, 1, T0, evening, None)]
    logbook = spark.createDataFrame(
        rows,
        "id BIGINT, taggable_id BIGINT, tag_id BIGINT, campaign_id BIGINT, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ",
    ).withColumn("created_by", F.lit(None).cast("bigint"))
    t = CrmTables.from_frames(spark, {"tags": tags, "taggable_logbook": logbook})
    dims = {
        "department": tag_ops.Dimension(1),
        "exit": tag_ops.Dimension(2, {"updated_at": "exit_on"}, dates_only=True),
    }
    values = tag_ops.dimension_values(t, 1, dims).collect()
    assert len(values) == 1
    assert sorted((v["value"] or "", v["n"]) for v in values[0]["department"]) == [("", 2), ("Pack", 5000)]
    assert [(v["value"], v["exit_on"], v["n"]) for v in values[0]["exit"]] == [("Gone", _dt.date(2024, 9, 5), 2)]
    members = spark.createDataFrame([(1, 10), (1, 10)], "campaign_id BIGINT, entity_id BIGINT")
    got = (
        tag_ops.attach_tag_dimensions(members, tag_ops.dimension_values(t, 1, dims), dims)
        .groupBy("department", "exit", "exit_on")
        .count()
        .collect()
    )
    # Two membership rows x (5000 + 2 departments) x 2 exits, as chained joins give.
    assert_same_rows(
        got,
        [("Pack", "Gone", _dt.date(2024, 9, 5), 2 * 5000 * 2), (None, "Gone", _dt.date(2024, 9, 5), 2 * 2 * 2)],
        "collapsed tag dimensions",
    )


@pytest.mark.parametrize("count", [None, 0, 1, 2, 4095, 4096, 4097, 10000])
def test_repeat_rows_gives_exact_copies(spark, count):
    df = spark.createDataFrame([("x", count), ("y", 3)], "k STRING, n BIGINT")
    got = dict(tag_ops.repeat_rows(df, "n").groupBy("k").count().collect())
    expected = max(count or 1, 1)
    assert got == {"x": expected, "y": 3}


def test_suppress_tagged_drops_every_row_of_the_person(spark):
    members = spark.createDataFrame(
        [(1, 10), (2, 10), (1, 11), (1, 11), (3, 12)], "campaign_id BIGINT, entity_id BIGINT"
    )
    suppressors = spark.createDataFrame([(10,), (10,), (99,)], "entity_id BIGINT")
    got = suppress_tagged(members, suppressors).select("campaign_id", "entity_id").collect()
    assert_same_rows(got, [(1, 11), (1, 11), (3, 12)], "suppression")


def test_signed_before_is_strict(spark):
    d = _dt.date
    df = spark.createDataFrame(
        [(d(2024, 9, 2), d(2024, 9, 1)), (d(2024, 9, 2), d(2024, 9, 2)), (d(2024, 9, 2), d(2024, 9, 3)),
         (d(2024, 9, 2), None)],
        "exit_date DATE, card DATE",
    )
    got = [r[0] for r in df.select(time_ops.signed_before("exit_date", "card")).collect()]
    assert got == [True, False, False, False]
