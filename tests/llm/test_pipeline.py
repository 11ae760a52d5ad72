"""The corpus pipeline on a small made-up corpus, and two operators against plain loops."""

from __future__ import annotations

import random

import xxhash

import corpus_pipeline
from campaignlens.llm.near_duplicates import keep_one_of_each, near_duplicates
from campaignlens.llm.winnowing import gram_hashes, gram_positions, with_fingerprint


def prose(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(3, 9))) for _ in range(n)]


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    pick = random.Random(6)
    good = [" ".join(prose(pick, 200)) for _ in range(60)]
    junk = ["BUY NOW!!! $$$ FREE " * pick.randint(20, 60) for _ in range(40)]
    copy = good[0].rsplit(" ", 2)[0] + " another end"
    repeated = good[1] + "\n" + (" ".join(prose(pick, 15)) + "\n") * 40
    docs = [(i, t, "en", "web", len(t)) for i, t in enumerate([*good, *junk, copy, repeated])]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    left, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns = left.columns
        left = stage(spark, left, str(tmp_path))
        assert left.columns == columns
        kept[name] = {r.doc_id for r in left.select("doc_id").collect()}
    assert kept["quality classifier"] >= {*range(60), 100} and not kept["quality classifier"] & set(range(60, 100))
    assert kept["quality rules"] == {*range(60), 100}
    assert kept["near-duplicates"] == set(range(60))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(60))
    held: dict[int, int] = {}
    for r in pieces:
        held[r.doc_id] = held.get(r.doc_id, 0) + r.length
    assert all(held[r.doc_id] == r.doc_tokens for r in pieces)


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    one, other = (" ".join(prose(random.Random(i), 40)) for i in range(2))
    rows = [(3, one, "x"), (5, one, "x"), (5, other, "x"), (5, other, "x"), (None, one, "x"), (7, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string")
    left = sorted((tuple(r) for r in keep_one_of_each(docs).collect()), key=repr)
    assert left == sorted([rows[0], *rows[2:]], key=repr)


def test_members_of_a_large_group_are_compared_in_blocks(spark):
    base = prose(random.Random(1), 100)
    docs = spark.createDataFrame([(i, " ".join([*base[:99], f"end{i}"])) for i in range(300)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}


def winnowed(text: str) -> list[tuple[int, int]]:
    """Hash and place of every gram that a plain loop over the windows keeps."""

    def joined(*numbers: int) -> int:
        seed = 42
        for number in numbers:
            seed = xxhash.xxh64_intdigest(number.to_bytes(8, "little"), seed=seed)
        return seed

    pieces = [xxhash.xxh64_intdigest(word[i : i + 4].encode(), seed=42) for word in text.split() for i in range(0, len(word), 4)]
    pairs = [joined(a, b) for a, b in zip(pieces, pieces[1:])]
    grams = [joined(a, b) for a, b in zip(pairs, pairs[2:])]
    hashes = [g >> 25 for g in grams]
    kept = []
    for i in range(max(1, len(hashes) - 7)):
        window = list(enumerate(hashes[i : i + 8], i))
        place, smallest = min(window, key=lambda x: (x[1], -x[0]))
        if (smallest, place) not in kept:
            kept.append((smallest, place))
    return kept


def test_fingerprints_equal_a_plain_loop_over_windows(spark):
    pick = random.Random(2)
    texts = [" ".join(prose(pick, n)) for n in (3, 10, 80)] + ["la " * 30, "abcd" * 50, "one two one two " * 9]
    found = with_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "f")
    for r in found.select("text", gram_hashes(found.f).alias("hashes"), gram_positions(found.f).alias("places")).collect():
        assert list(zip(r.hashes, r.places)) == winnowed(r.text), r.text
