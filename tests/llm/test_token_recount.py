"""Recounts after edits against counting the new texts."""

from __future__ import annotations

import random

import pytest

from lakecart.llm import jobs, token_recount
from lakecart.llm.byte_bpe import transducer
from lakecart.llm.token_recount import LEAF_PIECES, CountTree, Edit, apply_edits, make_leaves

BITS = ["a", "the ", "'s", " ", "   ", "\n", "12", "é", "漢", "!!", "don't ", "\t "]


@pytest.fixture(scope="module")
def machine():
    return transducer(jobs.rank_file())


def tree_of(text, machine):
    return CountTree(make_leaves(machine.split.findall(text), machine))


def some_text(pick, length):
    return "".join(pick.choices(BITS, k=pick.randrange(length)))


def test_any_edits_give_the_count_of_the_new_text(machine, monkeypatch):
    # Tiny leaves, so that edits reach over many of them.
    monkeypatch.setattr(token_recount, "LEAF_PIECES", 2)
    pick = random.Random(8)
    for _ in range(1500):
        text = some_text(pick, 60)
        tree = tree_of(text, machine)
        # Later edits start from the leaves that earlier ones left.
        for _ in range(3):
            places = sorted(pick.randrange(len(text) + 1) for _ in range(2 * pick.randrange(6)))
            edits = [Edit(a, b, some_text(pick, 4)) for a, b in zip(places[::2], places[1::2], strict=True)]
            expected, done = "", 0
            for edit in edits:
                expected, done = expected + text[done : edit.start] + edit.new, edit.end
            expected += text[done:]
            text, tree, _ = apply_edits(text, tree, edits, machine)
            assert text == expected
            assert tree.tokens == len(machine.encode(text))
            assert sum(chars for chars, _ in tree.leaves) == len(text)


def test_an_edit_in_every_leaf_encodes_the_text_once(machine):
    text = "Some words of a longer text, and more. " * 2000
    tree = tree_of(text, machine)
    edits = [Edit(i, i + 1, "xy") for i in range(50, len(text), 100)]
    edited, after, encoded = apply_edits(text, tree, edits, machine)
    assert after.tokens == len(machine.encode(edited))
    assert encoded <= 1.1 * len(edited)


def test_one_edit_encodes_two_leaves_at_most(machine):
    text = "word " * 50_000
    tree = tree_of(text, machine)
    _, after, encoded = apply_edits(text, tree, [Edit(100_000, 100_004, "lord")], machine)
    assert encoded <= 2 * 5 * LEAF_PIECES and after is tree


def test_recounts_of_rows(spark, machine):
    texts = ["Write to ann@example.org!!! or call 1234567890 now", "no edits here", "", None, "a!!" * 500]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    edited = token_recount.add_pattern_edits(token_recount.add_leaves(docs, jobs.rank_file()), jobs.TIDY)
    rows = token_recount.recount_after_edits(edited, jobs.rank_file(), leaves_column="leaves").collect()
    assert rows[0].recount.text == "Write to [address]! or call [number] now"
    for row in rows:
        assert row.recount.n_tokens_before == sum(leaf.tokens for leaf in row.leaves) == len(machine.encode(row.text or ""))
        assert row.recount.n_tokens == len(machine.encode(row.recount.text))
        assert sum(leaf.tokens for leaf in row.recount.leaves) == row.recount.n_tokens
    # Without stored leaves the texts are counted first, with the same result.
    again = token_recount.recount_after_edits(edited, jobs.rank_file()).collect()
    assert [row.recount for row in again] == [row.recount for row in rows]
