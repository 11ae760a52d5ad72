import hashlib
import random

import pytest

from campaignlens.llm import chat_repair
from campaignlens.llm.chat_repair import Repair, audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, repeats string, audit int"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows: list[tuple]) -> tuple[int, str, tuple[str, ...]]:
    """Cost, letters and turns of the best repair: all edits of all rows, with every tie kept to the end."""

    def best(ways: dict) -> dict:
        return {s: {w for w in some if w[0] == min(some)[0]} for s, some in ways.items()}

    def with_insertions(ways: dict) -> dict:
        for _ in range(3):
            more = {s: set(some) for s, some in ways.items()}
            for state, some in ways.items():
                for role in "ua":
                    if (state, role) in NEXT:
                        added = {(cost + 5, letters + "I", (*turns, f"{NAMES[role]}:")) for cost, letters, turns in some}
                        more.setdefault(NEXT[state, role], set()).update(added)
            ways = best(more)
        return ways

    ways = {"": {(0, "", ())}}
    for role, text, fault in rows:
        after: dict = {}
        for state, some in with_insertions(ways).items():
            for cost, letters, turns in some:
                after.setdefault(state, set()).add((cost + 2, letters + "D", turns))
                if fault in ("blank", "duplicate"):
                    continue
                for edit, price, name in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                    if (state, name[:1]) in NEXT:
                        way = (cost + price + 5 * (fault == "truncated"), letters + edit, (*turns, f"{name}:{text}"))
                        after.setdefault(NEXT[state, name[:1]], set()).add(way)
        ways = best(after)
    ways = with_insertions(ways)
    return min(way for state in ("", "a") for way in ways.get(state, ()))


@pytest.mark.parametrize("settle_every", [1, 3, 64])
def test_search_equals_trying_all_edits(settle_every, monkeypatch):
    monkeypatch.setattr(chat_repair, "SETTLE_EVERY", settle_every)
    pick = random.Random(settle_every)
    for trial in range(1500):
        faults = [None, None, "truncated", *["blank", "duplicate"] * (trial % 2)]
        roles = ["system", "user", "assistant", "tool", ""]
        rows = [(pick.choice(roles), str(i), pick.choice(faults)) for i in range(pick.randint(0, 9))]
        repair = Repair()
        edits = [edit for row in rows for edit in repair.add(*row)] + repair.finish()
        turns = tuple(f"{e.role}:{e.text}" for e in edits if e.letter != "D")
        assert (repair.cost, "".join(e.letter for e in edits), turns) == cheapest(rows), rows


def test_final_edits_leave_memory():
    repair, final = Repair(), 0
    for i in range(20_000):
        final += len(repair.add("assistant" if i % 2 else "user", "Yes.", None))
        assert i < 200 or final > i - 200
    assert final + len(repair.finish()) == 20_000 and repair.cost == 0


# Made-up conversations with faults of every kind.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello and"),
    (2, None, "user", "Early?"), (2, 3, "user", "Late?"), (2, 5, "assistant", "Yes."),
    (3, 0, "user", None), (3, 1, None, "Who?"), (3, 2, "assistant", " \t"),
    (None, 0, "user", "Lost?"), (None, 1, "assistant", "Found."),
]


def test_audits_and_repairs_by_hand(spark):
    turns = spark.createDataFrame([(*t, "x", 7) for t in TURNS], SCHEMA).repartition(3)
    audits = {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    # gaps, blank, duplicate, truncated, illegal, cost, letters
    assert audits[1] == (2, 0, 1, 1, 1, 6, "RRDD", digest("user:Be brief.\nassistant:Hi!"))
    assert audits[2] == (1, 0, 0, 0, 1, 2, "DKK", digest("user:Late?\nassistant:Yes."))
    assert audits[3] == (0, 2, 0, 0, 2, 6, "DDD", digest(""))
    assert audits[None] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Lost?\nassistant:Found."))

    repaired: dict = {}
    for r in repair_conversations(turns).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert repaired[2] == [("D", None, None), ("K", "user", "Late?"), ("K", "assistant", "Yes.")]
    for conv_id, edits in repaired.items():
        assert "".join(e for e, _, _ in edits) == audits[conv_id][6]
        assert digest("\n".join(f"{role}:{text}" for e, role, text in edits if e != "D")) == audits[conv_id][7]


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(empty).collect() == [] and repair_conversations(empty).collect() == []
