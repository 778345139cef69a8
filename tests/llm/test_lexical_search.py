"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from lakecart.llm import lexical_search
from lakecart.llm.lexical_search import Block, Query, search, terms_of


def ranked(docs, items, k):
    """Score all documents for all items."""
    counted = [(doc, Counter(terms_of(text))) for doc, text in docs]
    n_docs = sum(1 for _, terms in counted if terms)
    all_terms = sum(terms.total() for _, terms in counted)
    held_by = Counter(term for _, terms in counted for term in terms)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    result = []
    for item, terms in wanted.items():
        hits = []
        for doc, counts in counted:
            length = 50 + 50 * counts.total() * n_docs // max(1, all_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1)))
                * (10**9 * counts[t] // (1000 * counts[t] + 20 * length))
                for t in terms
                if t in counts
            )
            if score > 0:
                hits.append((-score, doc is not None, doc))
        hits.sort()
        result += [(item, rank, hit[2], -hit[0]) for rank, hit in enumerate(hits[:k], 1)]
    return result


def test_terms_are_lower_case_letters_digits_and_non_ascii():
    assert terms_of("Ab-c_1É\tÉ;x") == [b"ab", b"c", b"1\xc3\x89", b"\xc3\x89", b"x"]
    assert terms_of(None) == terms_of(" ,.") == []


def test_search_equals_scoring_all_documents(spark, monkeypatch):
    # Small blocks and groups, so that bounds and group edges matter.
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 20)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 3)
    pick = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(40)]
    docs = [(i, " ".join(pick.choices(words, weights, k=pick.randrange(60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "W1 w1. w1"), (None, "w1 w2"), (7, "w1 w2"), (7, "w1 w2")]
    items = [(i, " ".join(pick.choices(words, k=8))) for i in range(7)]
    items += [(3, "w1 more"), (None, "w2"), (8, None), (9, "absent")]
    got = search(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        k=10,
    ).collect()
    key = str
    assert sorted(map(tuple, got), key=key) == sorted(ranked(docs, items, 10), key=key)


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search(none, queries).collect() == []
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert search(docs, queries.where("item_id > 1")).collect() == []


def test_joint_maxima_skip_more_than_single_ones():
    # Term 0 is strong in document 0 only, term 1 in document 1 only.
    terms, docs, impacts = np.array([0, 0, 1, 1, 2]), np.array([0, 1, 0, 1, 2]), np.array([9, 1, 1, 9, 12])
    block = Block(3, terms, docs, impacts, 3, np.array([[0, 1]]))
    paired = Query("q", np.array([0, 1, 2]), np.array([-1, 0, -1]))
    alone = Query("q", np.array([0, 1, 2]), np.array([-1, -1, -1]))
    assert block.most(paired)[2] == 10 and block.most(alone)[2] == 18
    for query in (paired, alone):
        found, scores = block.search(query, 12)
        assert found.tolist() == [2] and scores.tolist() == [12]
