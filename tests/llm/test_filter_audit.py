from itertools import permutations

import numpy as np

from campaignlens.llm.filter_audit import audit_filters, document_failures, failed_filters
from campaignlens.plans.storage import new_output_dir, stored_steps

LONG = " ".join(f"w{i}" for i in range(200))
SCHEMA = "doc_id long, lang string, text string, mask int, block string"
# Made-up texts: each fails other filters, some repeat others, and some rows lack an id, a language or a text.
DOCS = [
    (1, "en", LONG), (2, "en", LONG), (3, "de", LONG), (3, "de", LONG), (4, "en", LONG + " #"), (5, "en", "too short"),
    (6, "en", "LOUD & SHORT"), (7, None, None), (8, "", ""), (9, "de", "a " * 500), (None, "en", LONG), (10, "fr", LONG.upper()),
    (11, "fr", "TOO SHORT"), (12, "en", "too short"), (13, "en", "the the the"), (0, "en", "x" * 50_000),
]
LABELS = [(1, 1, 0), (2, 1, 0), (2, None, 1), (5, 0, 1), (8, 1, 1), (None, 1, 1), (9, None, None)]


def removed_by(name: str, doc: tuple, docs: list[tuple]) -> bool:
    doc_id, _, text = doc[0], doc[1], doc[2] or ""
    words = text.split()
    if name == "A":
        return len(words) < 200
    if name == "B":
        return 100 * len(set(words)) < 50 * len(words)
    if name == "C":
        return 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)
    if name == "D":
        return any(c in text for c in "#$%&*|")
    return doc_id is not None and any(d[0] is not None and d[0] < doc_id and (d[2] or "") == text for d in docs)


def expected(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    """Apply the filters one after another in every order."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, toxic in labels if toxic == 1 and i is not None}
    rows, total = {}, {}
    for part in {d[1] or "" for d in docs}:
        own = [d for d in docs if (d[1] or "") == part]
        fails = [{f for f in "ABCDE" if removed_by(f, d, docs)} for d in own]
        for order in map("".join, permutations("ABCDE")):
            left = set(range(len(own)))
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                hit = {i for i in range(len(own)) if f in fails[i]}
                left -= gone
                total[part, f] = total.get((part, f), 0) + len(gone)
                rows[part, order, step] = (
                    len(left), len(gone), len(hit - gone), sum(x == {f} for x in fails),
                    sum(own[i][0] in good for i in gone), sum(own[i][0] in toxic for i in gone),
                )
    return {(*key, *row, total[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_equals_filtering_in_every_order(spark):
    docs = spark.createDataFrame([(*d, 9, "x") for d in DOCS], SCHEMA)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in audit_filters(docs, labels).collect()]
    assert len(found) == 4 * 120 * 5
    assert set(found) == expected(DOCS, LABELS)


def test_bloom_filter_loses_no_repeat(spark):
    """Enough random texts for several blocks; every third text is there twice."""
    numbers = [int(i) for i in np.random.default_rng(3).integers(0, 10**12, 15_000)]
    rows = [(i, "en", str(n)) for i, n in enumerate(numbers + numbers[::3])]
    keep = stored_steps(new_output_dir(spark, "test"))
    found = document_failures(spark.createDataFrame(rows, "doc_id long, lang string, text string"), keep)
    first = {}
    for i, _, text in rows:
        first.setdefault(text, i)
    assert {r.doc_id for r in found.where("mask >= 16").collect()} == {i for i, _, text in rows if first[text] < i}
    assert found.count() == len(rows)


def test_no_documents_have_no_parts(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).collect() == []


def test_limits_of_single_filters():
    assert failed_filters(LONG) == 0
    assert failed_filters(LONG.rsplit(" ", 1)[0]) == 1
    assert failed_filters("a b " * 100) == 2
    assert failed_filters("") == 1
