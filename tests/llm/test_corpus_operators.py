"""The corpus operators against brute force, exact round trips and held-out labels.

All texts, pages and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campaignlens.llm import jobs, quality_rules, training_order, warc
from campaignlens.llm.chat_trees import escape, format_conversations, read_conversations, read_sequences, unescape, write_sequences
from campaignlens.llm.near_duplicates import near_duplicates
from campaignlens.llm.packing import pack, pack_documents
from campaignlens.llm.segmentation import PieceLattice, apply_edits, decode_segmentations, segment_documents
from campaignlens.llm.templates import extract_main_text
from campaignlens.llm.winnowing import likeness, with_fingerprint
from campaignlens.llm.word_bpe import WordBpe

DOCS = "doc_id long, text string, component string"


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, short, null, empty and odd texts, with a column that clashes with a result's."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "ONE", "ÉTÉ été", "a\x1cb </w> <|endoftext|>", "long" * 5000]
    for size in (6, 30, 200):
        base = words(rng, size)
        texts += [" ".join(base), " ".join(base).upper()]
        for edits in (1, 2, 5, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = f"x{rng.random()}"
            texts.append("\n".join(copy))
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], DOCS)


def check_near_duplicates(docs):
    """Compare the operator with all pairs of ``docs`` compared."""
    sets, parent = {}, {}
    for r in docs.collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id], parent[r.doc_id] = set(zip(w, w[1:])) if len(w) > 1 else set(w), r.doc_id

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_near_duplicates_equal_all_pairs(spark, docs):
    check_near_duplicates(docs)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_beside_a_large_group_are_found(spark):
    """Edited and shortened copies of one made-up text; many are linked with each other but not with its centre."""
    rng = random.Random(5)
    base, rows = words(rng, 150), []
    for i in range(160):
        copy = base[: rng.choice([150, 150, 135, 120, 105, 90])]
        for at in rng.sample(range(len(copy)), rng.randrange(0, 16)):
            copy[at] = f"edit{rng.randrange(12)}"
        rows.append((i, " ".join(copy)))
    check_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))


def test_repeated_words_equal_every_window_compared():
    rng = random.Random(2)
    for _ in range(60):
        text = [b"%d" % rng.randrange(3) for _ in range(rng.randrange(40))]
        windows = [tuple(text[i : i + 8]) for i in range(len(text) - 7)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality_rules.repeated_words(text) == len(hit)


def test_rules_policies_and_ablations(spark):
    clean = " ".join(f"word{i}" for i in range(30))
    rows = [(1, clean), (2, "too short"), (3, clean + " ###### %%%%%%"), (4, None), (5, "# $ %")]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    names = {r.doc_id: [x.name for x in quality_rules.RULES if r.failures >> x.bit & 1] for r in ledger.collect()}
    assert names == {1: [], 2: ["too_short"], 3: ["symbols"], 4: ["too_short"], 5: ["too_short", "symbols"]}
    lost = quality_rules.ablations(ledger, [quality_rules.CORPUS_POLICY]).collect()
    assert {r.rule: (r.failed, r.only_this_rule) for r in lost} == {"too_short": (3, 2), "symbols": (2, 1)}


def test_quality_scores_on_held_out_labels(spark, sf001):
    scores = jobs.quality_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right, n = scores.where("held_out").agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * n > 0


@given(st.lists(st.integers(1, 50), max_size=40))
def test_packing_holds_every_token_once_without_padding(lengths):
    sequences = pack(lengths, 16)
    held = sorted((item, start, n) for s in sequences for item, start, n in s)
    for item, n in enumerate(lengths):
        at = 0
        for _, start, length in (p for p in held if p[0] == item):
            assert start == at
            at += length
        assert at == n
    assert all(sum(p[2] for p in s) in (1, 2, 4, 8, 16) for s in sequences)


def test_packed_ids_are_the_tokenizers_own(spark, docs):
    spec = jobs.vocabulary("word_bpe_49k.json")
    exact = WordBpe(spec)._exact
    found: dict[int, list] = {}
    for r in pack_documents(docs, spec).collect():
        found.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for r in docs.collect():
        want = [*exact.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert sum((ids for _, ids in sorted(found[r.doc_id])), []) == want
    assert pack_documents(docs.limit(0), spec).count() == 0


def test_long_texts_are_packed_in_smaller_groups(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.expr("repeat('long text ', 100)").alias("text"))
    spec = jobs.vocabulary("word_bpe_49k.json")
    for group_bytes, groups in ((40_000, 1), (4_000, 10)):
        pieces = pack_documents(docs, spec, group_bytes=group_bytes)
        held = pieces.groupBy("doc_id").agg(F.sum("length").alias("held"), F.first("doc_tokens").alias("tokens"))
        assert held.where("held = tokens").count() == 40
        assert groups // 2 < pieces.select(F.shiftright("sequence_id", 32)).distinct().count() <= groups


@pytest.mark.parametrize("n", [1, 2, 17, 1000])
def test_slots_are_a_permutation_that_can_be_undone(n):
    slots = training_order.permute(np.arange(n), n, key=9)
    assert sorted(slots) == list(range(n))
    assert (training_order.permute(slots, n, key=9, inverse=True) == np.arange(n)).all()


def test_shards_hold_all_tokens_in_slot_order(spark, docs, tmp_path):
    spec = jobs.vocabulary("word_bpe_49k.json")
    index = training_order.write_training_order(docs.coalesce(1), str(tmp_path), spec, 49407, 49408, length=64, shard_sequences=5)
    rows = sorted(index.collect(), key=lambda r: r.sequence)
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    read = [training_order.read_sequences(r.path, r.slot % 5, 1, 64)[0] for r in rows]
    encode = WordBpe(spec).encode
    want = np.concatenate([np.append(encode(r.text), 49407) for r in docs.collect()])
    assert (np.concatenate(read)[: len(want)] == want).all()


def test_archives_read_back_from_any_split(spark, tmp_path):
    noise = "".join(random.Random(1).choices("abcdefghij é<>", k=30_000))
    rows = [(3, "http://a/ b", noise), (1, None, noise), (2, "http://a/", "short"), (4, "http://b/", "short"), (5, "http://c/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    files = spark.createDataFrame(warc.write_pages(pages, str(tmp_path)).collect(), "path string, length long")
    digest = hashlib.sha256(noise.encode()).hexdigest()
    for split in (100, 5000, 1 << 20):
        got = {r.page_id: r for r in warc.read_archives(files, split).collect()}
        assert len(got) == 5 == warc.read_archives(files, split).count()
        assert got[1].record_type == "response" and got[1].payload.decode() == noise
        assert (got[3].record_type, got[3].refers_to, got[3].payload_digest) == ("revisit", 1, digest)
        assert got[3].payload_bytes == len(noise.encode())
        assert [got[i].record_type for i in (2, 4, 5)] == ["response"] * 3


def test_main_text_without_template_and_asides(spark):
    page = (
        "<html><head><title>T</title></head><body><div class=top>Our site</div><div>Call us</div><div class='sidebar'>s</div>"
        "<div><h2>Head &amp; {0}</h2><p>One <b>two</b>\n three {0}<p>Last<br>line {0}</div><div id=comments>no</div><script>x('</p>')</script></body></html>"
    )
    rows = [(i, f"http://host.example/{i}", page.format(f"n{i}")) for i in range(6)]
    rows += [(7, None, None), (8, "odd", "<article><p>Only <i>this</i></article><footer>f"), (9, "odd", "a < b")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Head & n3\nOne two three n3\nLast line n3"
    assert (got[7], got[8], got[9]) == ("", "Only this", "a < b")


def main_texts(spark, pages: list[str], host: str = "host.example") -> list[str]:
    rows = [(i, f"http://{host}/{i}", page) for i, page in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_templates_cut_articles_too_and_teasers_are_not_the_page(spark):
    notice = "<html><body><article><h1>Head {0}</h1><div>Call our office for help</div><p>Story {0}</p></article></body></html>"
    assert main_texts(spark, [notice.format(f"n{i}") for i in range(8)])[3] == "Head n3\nStory n3"
    teaser = "<body><div><p>The whole long story of the page {0}</p></div><article>More {0}</article></body>"
    assert main_texts(spark, [teaser.format(f"n{i}") for i in range(8)])[3] == "The whole long story of the page n3\nMore n3"
    # An article at several addresses of a host, once with an edited ending, is no template.
    copy = "<body><article><h1>Same</h1><p>" + "long text " * 30 + "</p><p>{0}</p></article></body>"
    assert main_texts(spark, [copy.format(x) for x in ("end", "end", "end", "other end")])[3].startswith("Same\nlong text")


def test_names_drop_neither_wrappers_nor_sections(spark):
    article = "<nav>Menu</nav><article><h1>Head</h1><p>The story</p></article><div>Imprint</div>"
    assert main_texts(spark, [f"<body><div class='right-sidebar'>{article}</div></body>"]) == ["Head\nThe story"]
    assert main_texts(spark, [f"<body><form id=search>{article}</form></body>"]) == ["Head\nThe story"]
    assert main_texts(spark, ["<form><div>Menu</div><p>A page without an article</p><div class=comments>no</div></form>"]) == ["Menu\nA page without an article"]
    headed = "<section id='sharing-data'><h2 id='related-work'>Sharing data</h2><p>How we share</p></section>"
    assert main_texts(spark, [f"<article><p>First</p>{headed}</article>", f"<div><p>First</p>{headed}</div>"]) == ["First\nSharing data\nHow we share"] * 2
    related = "<body><article><h1>Head {0}</h1><p>Story {0}</p><div class=related><p>Read on: {0}</p></div></article></body>"
    assert main_texts(spark, [related.format(f"n{i}") for i in range(8)])[3] == "Head n3\nStory n3"


def test_every_layout_of_a_host_has_its_template(spark):
    boxes = ["<div>{1}</div><div>{2}</div>", "<section><div>{1}</div><div>{2}</div></section>", "<table><tr><td>{1}<td>{2}</table>"]
    boxes += [f"<div class=kind-{x}><div>{{1}}</div><div>{{2}}</div></div>" for x in "abc"]
    pages = [
        "<html><body>" + boxes[i % 6].format("", f"Menu of {i % 6}", f"Notice of {i % 6}") + f"<div><p>Story n{i}</p></div></body></html>"
        for i in range(60)
    ]
    assert main_texts(spark, pages) == [f"Story n{i}" for i in range(60)]
    # Layouts of the same boxes differ in their words only.
    same = [f"<html><body><div>Menu {i % 3}</div><div>Notice {i % 3}</div><div>Imprint {i % 3}</div><p>Story n{i}</p></body></html>" for i in range(30)]
    assert main_texts(spark, same) == [f"Story n{i}" for i in range(30)]


def test_fingerprints_of_equal_and_shared_text(spark):
    rng = random.Random(3)
    shared, other = " ".join(words(rng, 60)), " ".join(words(rng, 60))
    rows = [(shared, shared, 1.0), (shared, other, 0.0), ("", None, 1.0), ("ab", "ab", 1.0)]
    df = spark.createDataFrame(rows, "a string, b string, want double")
    df = with_fingerprint(with_fingerprint(df, "a", "fa"), "b", "fb")
    assert all(abs(r.want - r.got) < 0.1 for r in df.select("want", likeness(F.col("fa"), F.col("fb")).alias("got")).collect())
    passage = " ".join(words(rng, 12))
    pairs = spark.createDataFrame([(f"{shared} {passage} x", f"y {passage} {other}")], "a string, b string")
    pairs = with_fingerprint(with_fingerprint(pairs, "a", "fa"), "b", "fb")
    assert pairs.select(likeness(F.col("fa"), F.col("fb"))).first()[0] > 0


def test_passages_without_spaces_are_found_wherever_they_start(spark):
    rng = random.Random(4)
    rows = []
    for first, last in ((0x4E00, 0x9FFF), (0x3041, 0x3096), (0x0E01, 0x0E2E)):
        make = lambda n, a=first, b=last: "".join(chr(rng.randint(a, b)) for _ in range(n))
        for shift in range(8):
            passage = make(15)
            rows.append((make(20) + passage + make(9), make(20 + shift) + passage + make(7)))
    df = spark.createDataFrame(rows, "a string, b string")
    df = with_fingerprint(with_fingerprint(df, "a", "fa"), "b", "fb")
    assert all(r[0] > 0 for r in df.select(likeness(F.col("fa"), F.col("fb"))).collect())


@given(st.text(alphabet="<>[]\\/|sINSTYim_startend ", max_size=40) | st.sampled_from(["<s>", "<\\\\s>", "<<SYS>>[INST]"]))
def test_control_strings_are_escaped_reversibly(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in ("<|im_start|>", "<|im_end|>", "</s>", "[INST]", "<<SYS>>"))


def test_conversations_read_back_and_share_turns(spark):
    talks = {1: [("user", "hi"), ("assistant", "yes")], 2: [("user", "hi"), ("assistant", "yes"), ("user", "</s>")], 3: [("a\nb\\", "")]}
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    ranks = jobs.vocabulary("byte_bpe_50k.tiktoken")
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = format_conversations(turns, ranks).coalesce(1)
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read_conversations(made, ranks).collect()} == talks
    tree = next(r for r in made.collect() if {x.conv_id for x in r.leaves} & {2})
    last = tree.nodes[next(x.node for x in tree.leaves if x.conv_id == 2)]
    assert [(x.begin, x.end) for x in last.attends] == [(0, last.begin)] and tree.positions[last.begin] == last.begin


def test_conversations_are_written_and_read_in_small_batches():
    # Made-up chats: half of them are copies of one, the others begin each in their own way.
    talks = {i: [{"role": "user", "text": f"{max(i, 1000)} " + "so it goes on " * 100}] for i in range(2000)}
    ranks = jobs.vocabulary("byte_bpe_50k.tiktoken")
    rows = pa.RecordBatch.from_pylist([{"conv_id": i, "turns": turns} for i, turns in talks.items()])
    made = list(write_sequences(iter([rows]), ranks, 8192))
    assert sum(b.num_rows for b in made) == 1000 and max(b.nbytes for b in made) < 2_500_000
    whole = pa.Table.from_batches(made).combine_chunks().to_batches()
    got = list(read_sequences(iter(whole), ranks))
    assert max(b.nbytes for b in got) < 500_000
    assert {r["conv_id"]: r["turns"][0]["text"] for b in got for r in b.to_pylist()} == {i: turns[0]["text"] for i, turns in talks.items()}


def test_segmentations_are_the_best_of_all(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    lattice = PieceLattice(model, 3)

    def every(rest: str):
        if not rest:
            yield 0.0
        for n in range(1, len(rest) + 1):
            if piece := lattice.pieces.get(rest[:n], None):
                for score in every(rest[n:]):
                    yield score + piece[1]

    for word in (" thanedble", " under", " a"):
        assert [s for s, _ in lattice.search(word)] == sorted(every(word.replace(" ", "▁")), reverse=True)[:3]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in segment_documents(docs, model).collect():
        assert r.decodes and lattice.decode(r.ids) == texts[r.doc_id]
        assert all(lattice.decode(apply_edits(r.ids, o.edits)) == texts[r.doc_id] and o.score <= r.score for o in r.others)
    for r in decode_segmentations(segment_documents(docs, model), model).collect():
        assert r.texts == [texts[r.doc_id]] * (1 + len(r.others))
    _, ids, others = lattice.segment("read it back")
    assert lattice.decodes("read it back", ids, others) and not lattice.decodes("read it backs", ids, others)
    assert not lattice.decodes("read it back", ids, [(0.0, [(0, 1, others[0][1][0][2][:1])])])


def test_every_document_is_read_back_from_its_segmentations(spark, sf001):
    got = jobs.best_segmentations(spark, sf001)
    assert got.where("decodes").count() == got.count() > 0
