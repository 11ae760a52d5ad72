import random

from campaignlens.llm.toxicity import FEATURES, Lexicon, describe, entries, fit_toxicity_model, plain_word

SCHEMA = "doc_id long, text string, score double, features string, label int"


def made_up_documents(n: int, seed: int) -> tuple[list[tuple], list[tuple]]:
    """Invented words, of which those that start with "grom" or "skaz" stand for insults; a third of the texts have some."""
    pick = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(pick.choices(["la", "ne", "tor", "mi", "su"], k=3)) for _ in range(pick.randint(5, 60))]
        if toxic := i % 3 == 0:
            for _ in range(pick.randint(2, 4)):
                words.insert(pick.randrange(len(words)), pick.choice(["gromla", "gr0mne", "skazmi", "Skaztor!", "gromsu"]))
        docs.append((i, " ".join(words), 0.5, "x", 1))
        labels.append((i, int(toxic)))
    return docs, labels


def test_finds_toxic_texts_that_it_was_not_shown(spark):
    docs, labels = made_up_documents(900, 1)
    known = [x for x in labels if x[0] % 5]
    odd = [(-1, None, None, None, None), (-2, "", None, None, None), (-3, "la " * 200_000, None, None, None), (None, "gromla skazmi gromsu", None, None, None), *docs[:2]]
    table = spark.createDataFrame(docs + odd, SCHEMA)
    model = fit_toxicity_model(table, spark.createDataFrame([*known, (None, 1), (7, None)], "doc_id long, toxic int"))
    rows = model.score(table).collect()
    assert len(rows) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    scores = {r.doc_id: r.score for r in rows}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, toxic in labels if i % 5 == 0]
    assert sum(right) / len(right) > 0.95
    assert max(scores[i] for i in (-1, -2, -3)) < 0.5 < scores[None]


def test_one_label_gives_one_probability(spark):
    docs = spark.createDataFrame(made_up_documents(20, 2)[0], SCHEMA)
    labels = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int")
    for known, most in ((labels, 0.1), (labels.limit(0), 0.5)):
        scores = {r.score for r in fit_toxicity_model(docs, known).score(docs).collect()}
        assert len(scores) == 1 and scores.pop() <= most


def test_features_of_a_text():
    assert plain_word("gr0m.") == ("grom", True) and plain_word("(ok)") == ("ok", False) and plain_word("1999") == ("1999", False)
    assert entries("gromla") == ["grom-", "groml-", "gromla-", "gromla"]
    found = dict(zip(FEATURES, describe("You are GROMLA! Far from here and there stands another gr0m", Lexicon(frozenset(["grom-"]))), strict=True))
    assert found["toxic_share"] == 2 / 11 and found["distinct_toxic_words"] == 1
    assert found["toxic_near_you"] == 0.5 and found["you_share"] == 1 / 11
    assert found["shouted_share"] == 1 / 11 and found["disguised_share"] == 1 / 11
    assert describe(None, Lexicon(frozenset())) == describe(" \n", Lexicon(frozenset())) == (0.0,) * len(FEATURES)
