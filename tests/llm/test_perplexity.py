"""The language model's probabilities and verdicts on small texts made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lakecart.llm import perplexity as P

GOOD = ["the cat sat on the mat and the dog ran to the tree", "a dog and a cat ran on the mat to the tree"] * 3
NAMES = ["cat", "dog", "hen", "fox", "cow"]


def test_chances_add_up_to_one(spark):
    texts = [(i, t) for i, t in enumerate([*GOOD, "", None])]
    model = P.train(spark.createDataFrame(texts, "key long, text string"))
    table = {row.gram: row for row in model.grams.collect()}
    words = sorted(set(" ".join(GOOD).split()))

    def chance(before: str, word: str | None) -> float:
        """Of a word after others; None is the end of the text."""
        sizes = P.hash_grams(" ".join([before, word or ""]))
        at = -2 if word else -1
        gains = [table[grams[at]].gain for grams in sizes if grams[at] in table]
        rests = [table[grams[at - 1]].rest for grams in sizes[:-1] if grams[at - 1] in table]
        return np.exp(model.unknown + sum(gains) + sum(rests))

    for before in ("", "the", "on the", "tree cat", "new words"):
        total = sum(chance(before, word) for word in [*words, "unheard", None])
        assert np.isclose(total, 1, atol=1e-9)


def test_word_order_and_rare_scripts_count(spark):
    # Texts made up for the test: trusted ones in two scripts, then the same words or letters shuffled.
    english = [f"the {a} sat on the mat and the {b} ran to the tree" for a in NAMES for b in NAMES]
    greek = [f"η {a} κάθισε στο χαλί και ο σκύλος έτρεξε στο δέντρο" for a in ("γάτα", "κότα", "μύγα")] * 2
    good = [*english, *greek]
    shuffled = "tree the to mat ran cat and the on dog sat the the " * 8
    noise = "ξψ ζχφ ψψξ θζξ χχψ ζζφ ξθψ φψζ " * 8
    rows = [(i, t, "en") for i, t in enumerate([*good, shuffled, noise, english[7]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {row.doc_id: row for row in P.judge_quality(docs, spark.range(len(good)), tolerance=1.0).collect()}
    n = len(good)
    assert not got[n].kept and not got[n + 1].kept and got[n + 2].kept


def test_unlike_texts_go_and_odd_rows_stay_defined(spark):
    texts = [*GOOD, "#%&@ ZZXQ !!## %%&& QQZX ##@@ XXQZ &&%% ZQXX @@##" * 3, "", None]
    rows = [(i, t, None if i == 1 else "en", "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, GOOD[0], "xx", "extra")], "doc_id int, text string, lang string, perplexity string")
    trusted = spark.range(6).select(F.col("id").cast("int"))
    got = P.judge_quality(docs, trusted).collect()
    assert len(got) == 11
    kept = {row.doc_id: row.kept for row in got}
    assert all(kept[i] for i in [*range(6), None]) and not any(kept[i] for i in (6, 7, 8))
    assert all(row.perplexity is None for row in got if row.doc_id in (7, 8))


def test_without_documents_or_trust(spark):
    docs = spark.createDataFrame([(1, "some text", "en")], "doc_id int, text string, lang string")
    nobody = spark.createDataFrame([], "id int")
    assert [row.kept for row in P.judge_quality(docs, nobody).collect()] == [True]
    assert P.judge_quality(docs.limit(0), nobody).count() == 0
