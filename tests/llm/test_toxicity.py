"""The toxicity model on texts made up for the tests, with nonsense words as insults."""

from __future__ import annotations

import numpy as np

from lakecart.llm import toxicity

LETTERS = "bcdfghjklm"
INSULTS = [f"z{a}o{b}u" for a in LETTERS for b in LETTERS]


def test_lists_hold_all_strong_words():
    texts = [{word, "and"} for word in INSULTS for _ in range(6)] + [{"and", "fine"}] * 4000
    lists = toxicity.choose_lists(texts, np.array([1] * 600 + [0] * 4000))
    assert set().union(*lists) == set(INSULTS) and sum(map(len, lists)) == len(INSULTS)


def test_labels_count_where_no_voter_fires(spark):
    # Each word is in too few toxic texts, for as many clean ones, to enter a list.
    insults, others = INSULTS[:20], [word.replace("z", "p") for word in INSULTS[:20]]
    texts = [(f"so {word} here", int(word in insults)) for word in insults + others for _ in range(7)]
    rows = [(i, text, label) for i, (text, label) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert not model.lists
    scores = toxicity.add_toxicity(docs, model).collect()
    assert min(row.toxicity for row in scores if row.toxic) > max(row.toxicity for row in scores if not row.toxic)


def test_cut_parts_labels_that_training_has_not_seen():
    # Half of the toxic texts have a strong word, the others a weaker one that some clean texts share.
    rows = [np.array([1, 2])] * 60 + [np.array([1, 3])] * 60 + [np.array([1, 3])] * 6 + [np.array([1])] * 900
    toxic = np.array([1] * 120 + [0] * 906)
    target = np.where(np.arange(1026) < 60, 1.0, toxic * 0.4)
    cut = toxicity.best_cut(rows, target, toxic)
    weights, bias = toxicity.fit_classifier(rows, target)
    assert cut < 0 and weights[[1, 3]].sum() + bias > cut > weights[1] + bias
    assert toxicity.best_cut(rows, target, np.zeros(1026)) == toxicity.best_cut([], target[:0], toxic[:0]) == 0
