"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from lakecart.llm.periodic_runs import SuffixTree, collapse_runs, find_runs, runs_of


def all_runs(words, least=12):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(least, 2 * period):
                # Periods rise, so a run found before has the smallest one.
                if not any(a == i and n == length for a, n, _ in found):
                    found.add((i, length, period))
            i = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looped_words(pick):
    words = [str(pick.randrange(pick.choice([1, 2, 3, 9]))) for _ in range(pick.randrange(50))]
    loop = [str(pick.randrange(9)) for _ in range(pick.randrange(1, 12))]
    return words + loop * pick.randrange(5) + loop[: pick.randrange(len(loop))] + words[: pick.randrange(9)]


def test_runs_of_any_length_equal_trying_all_periods():
    pick = random.Random(2)
    for _ in range(400):
        if words := looped_words(pick):
            numbers = pd.factorize(np.array(words, dtype=object))[0] + 1
            assert list(map(tuple, runs_of(numbers, 1).tolist())) == all_runs(words, 1), words


def test_long_runs_are_found_between_other_words():
    pick = random.Random(3)
    for _ in range(400):
        words = [f"a{i}" for i in range(pick.randrange(30))] + looped_words(pick)
        found = find_runs([word.encode() for word in words])
        assert list(map(tuple, found.tolist())) == all_runs(words), words


def test_suffix_tree_orders_suffixes_and_extends():
    words = [2, 1, 2, 1, 3, 2, 1, 2, 2]
    tree = SuffixTree(np.array(words))
    assert tree.order.tolist() == sorted(range(10), key=lambda i: words[i:])
    for a in range(10):
        for b in range(a + 1, 10):
            size = 0
            while b + size < 9 and words[a + size] == words[b + size]:
                size += 1
            assert tree.common(np.array([a]), np.array([b])).tolist() == [size]


def test_collapse_leaves_one_period(spark):
    rows = [
        (1, "x " + "a b c\n" * 5 + "d"),
        (2, "a b a b a b a b a b a"),
        (3, None),
        (4, ""),
        (5, "é " * 12),
        (5, "é " * 12),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS found")
    got = [(r.doc_id, r.runs.text, [tuple(run) for run in r.runs.found]) for r in collapse_runs(docs).collect()]
    assert got == [
        (1, "x a b c d", [(1, 15, 3)]),
        (2, "a b a b a b a b a b a", []),  # Eleven words are too few.
        (3, "", []),
        (4, "", []),
        (5, "é", [(0, 12, 1)]),
        (5, "é", [(0, 12, 1)]),
    ]
    assert collapse_runs(docs.where("doc_id > 9")).collect() == []
