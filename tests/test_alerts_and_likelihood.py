"""Exit alerts from a stream and the likelihood of signing, against plain recomputation.

All people, tags and dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
import random

import numpy as np
import pytest

from campaignlens.plans.likelihood import signing_likelihood
from campaignlens.plans.storage import stored_steps
from campaignlens.streaming import exit_alerts
from crm_builder import CATEGORIES, CrmBuilder

DAY = _dt.timedelta(days=1)
START = _dt.date(2024, 9, 1)


def alerts_by_hand(log: list[tuple], groups: set[int], gone: int, min_people: int, min_share: float) -> set[tuple]:
    people, exits, found = {}, {}, set()
    for person, campaign, tag, day in log:
        if tag in groups:
            people.setdefault((campaign, tag), set()).add(person)
        elif tag == gone:
            exits.setdefault((campaign, person), set()).add(day)
    for (campaign, tag), members in people.items():
        run: list[tuple] = []
        for i in range(-5, 80):
            day = START + i * DAY
            n = sum(any(day - 6 * DAY <= e <= day for e in exits.get((campaign, p), ())) for p in members)
            if n >= min_people and n / len(members) >= min_share:
                run.append((day, n))
            elif run:
                found.add((campaign, tag, run[0][0], run[-1][0], max(n for _, n in run)))
                run = []
    return found


def test_alerts_follow_late_rows_and_a_restart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exit_alerts, "MERGE_EVERY", 3)
    pick, b, log = random.Random(5), CrmBuilder(), []
    groups = {b.tag("Day", "shift"), b.tag(None, "shift"), b.tag("Press", "department")}
    gone, other = b.tag("quit", "not_in_unit"), b.tag("x", "authorization_card")
    for _ in range(500):
        row = (pick.randint(1, 40), pick.randint(1, 2), pick.choice([*groups, gone, gone, other]), START + DAY * pick.randint(0, 60))
        log.append(row)
        b.log(*row[:3], created=str(row[3]))
        b.log(*row[:3], created=str(START), deleted="2024-12-01")
    t, out, source = b.tables(spark), str(tmp_path / "alerts"), tmp_path / "log"
    rows = b.rows["taggable_logbook"]
    schema = t.logbook.schema
    settings = (t, str(source), out, CATEGORIES.not_in_unit, [CATEGORIES.shift, CATEGORIES.department], 3, 0.3, 1)
    assert exit_alerts.read_exit_alerts(spark, out).collect() == []

    seen = []
    for first, last in ((0, 3), (3, 8)):
        for i in range(first, last):
            spark.createDataFrame(rows[2 * i :: 16] + rows[2 * i + 1 :: 16], schema).coalesce(1).write.mode("append").parquet(str(source))
            seen += log[i::8]
        exit_alerts.start_exit_alerts(*settings).awaitTermination()
        got = [tuple(r) for r in exit_alerts.read_exit_alerts(spark, out).collect()]
        assert len(got) == len(set(got)) and set(got) == alerts_by_hand(seen, groups, gone, 3, 0.3)
    assert len(got) > 5


def test_likelihood_minimizes_the_penalized_loss(spark, tmp_path):
    pick, b = random.Random(6), CrmBuilder()
    b.campaign(1, "Mill")
    b.campaign(2, "Dock")
    tags = [b.tag(name, role) for name, role in (("Day", "shift"), ("Day", "shift"), (None, "department"))]
    card, gone, no_trait = b.tag("card", "authorization_card"), b.tag("quit", "not_in_unit"), b.tag("x", "hire_date")
    members, suppressed = {}, set()
    for person in range(1, 150):
        b.person(person, f"P{person}")
        for campaign in (1, 2, 3):
            if pick.random() < 0.5:
                continue
            held = {x for x in tags if pick.random() < 0.4}
            level = pick.choice([None, 1, 2])
            signed = pick.random() < (0.7 if tags[0] in held else 0.2)
            for tag in [*held, no_trait] * 2:
                b.log(person, campaign, tag)
            b.log(person, campaign, tags[1], deleted="2024-09-01")
            b.log(person, campaign, card, notes=("2024-09-01",) * 2 if signed else ("soon", None))
            b.member(person, campaign, level=level)
            b.member(person, campaign, level=None)
            if pick.random() < 0.05:
                b.log(person, campaign, gone)
                suppressed |= {person} if campaign < 3 else set()
            if campaign < 3:
                members[campaign, person] = ([x in held for x in tags] + [level == 1, level == 2], signed)
    b.member(999, 1)  # nobody's record

    x = np.array([[1, *traits] for traits, _ in members.values()], float)
    y = np.array([signed for _, signed in members.values()], float)
    w, penalty = np.zeros(x.shape[1]), 0.01 * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ w)
    expected = {k: q for (k, (_, signed)), q in zip(members.items(), 1 / (1 + np.exp(-x @ w)), strict=True) if not signed and k[1] not in suppressed}

    shifts = [CATEGORIES.shift, CATEGORIES.department]
    got = signing_likelihood(b.tables(spark), [1, 2], CATEGORIES, shifts, stored_steps(str(tmp_path / "a")), "null").collect()
    assert len(got) == len(expected) > 50 and suppressed
    assert {(r.campaign_id, r.entity_id): r.likelihood for r in got} == pytest.approx(expected, abs=1e-6)

    b.rows["global_notes"].clear()
    got = signing_likelihood(b.tables(spark), [1, 2], CATEGORIES, shifts, stored_steps(str(tmp_path / "b"))).collect()
    assert len(got) == sum(person not in suppressed for _, person in members) and {r.likelihood for r in got} == {0.0}
