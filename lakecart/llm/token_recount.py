"""Token counts that follow edits without encoding whole documents again.

A document's pre-tokens (the pieces that its vocabulary encodes separately) are
grouped into leaves, and a segment tree over the leaves sums their characters and
tokens. Edits encode only the leaves that they touch, plus the text around them
that can change how the pieces are cut, and update the sums above. All edits of a text
are taken together, so a leaf is encoded once however many of them it has. The leaves
are kept beside the document, so later edits start from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.byte_bpe import PATTERN, Transducer, transducer
from lakecart.llm.texts import use_small_batches

#: Pieces of a leaf.
LEAF_PIECES = 64
#: A piece depends on the text up to two characters beyond its end.
LOOKAHEAD = 2

Leaf = tuple[int, int]


class Edit(NamedTuple):
    """Replace text[start:end] by ``new``."""

    start: int
    end: int
    new: str


class CountTree:
    """Characters and tokens of a text's leaves, with their sums in a segment tree.

    ``sums`` is a heap: the children of node i are 2 * i and 2 * i + 1, and the leaves
    take its second half. Leaves may be empty.
    """

    def __init__(self, leaves: list[Leaf]):
        self.size = len(leaves)
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = [(0, 0)] * self.width + leaves + [(0, 0)] * (self.width - len(leaves))
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    @property
    def leaves(self) -> list[Leaf]:
        return self.sums[self.width : self.width + self.size]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one with text, and where it begins."""
        node, begin = 1, 0
        place = max(0, min(place, self.sums[1][0] - 1))
        while node < self.width:
            node *= 2
            if place >= begin + self.sums[node][0]:
                begin += self.sums[node][0]
                node += 1
        return node - self.width, begin

    def replace(self, parts: list[tuple[int, int, list[Leaf]]]) -> CountTree:
        """Put new leaves in the place of those from a first to a last one, for each part in order.

        Where they fit, only the sums above them change; otherwise a new tree is made.
        """
        if all(len(new) <= last - first for first, last, new in parts):
            for first, last, new in parts:
                leaves = new + [(0, 0)] * (last - first - len(new))
                begin, end = first + self.width, last + self.width
                self.sums[begin:end] = leaves
                while begin > 1:
                    begin, end = begin // 2, (end + 1) // 2
                    for node in range(begin, end):
                        self._add_up(node)
            return self
        old, leaves, done = self.leaves, [], 0
        for first, last, new in parts:
            leaves += old[done:first] + new
            done = last
        return CountTree([leaf for leaf in leaves + old[done:] if leaf[0]])


def make_leaves(pieces: list[str], machine: Transducer) -> list[Leaf]:
    """Encode pieces and group them into leaves."""
    groups = (pieces[i : i + LEAF_PIECES] for i in range(0, len(pieces), LEAF_PIECES))
    return [(sum(map(len, some)), sum(map(len, map(machine.pieces.__getitem__, some)))) for some in groups]


def apply_edits(text: str, tree: CountTree, edits: Iterable[Edit], machine: Transducer) -> tuple[str, CountTree, int]:
    """Make all edits; the new text, its tree, and how many characters were encoded.

    Edits name places in the text as it was and must not overlap. Those at one place keep their order.
    """
    edits = sorted(edits, key=lambda edit: edit[:2])
    parts, done = [], 0
    for edit in edits:
        parts += text[done : edit.start], edit.new
        done = edit.end
    edited = "".join([*parts, text[done:]])

    changed: list[tuple[int, int, list[Leaf]]] = []
    encoded = shift = i = 0
    while i < len(edits):
        # Cutting can begin anew at each piece's end, and pieces stand that end early enough before the edit.
        first, begin = tree.leaf_at(edits[i].start - LOOKAHEAD)
        last, end, at = first, begin, begin + shift
        pieces: list[str] = []
        while True:
            if last < tree.size:
                end += tree.sums[tree.width + last][0]
                last += 1
            to_end = last == tree.size
            while i < len(edits) and (to_end or edits[i].start < end + LOOKAHEAD):
                shift += len(edits[i].new) - (edits[i].end - edits[i].start)
                i += 1
            if not to_end and max(edits[i - 1].start + 1, edits[i - 1].end) > end:
                continue
            goal = len(edited) if to_end else end + shift
            while at < goal:
                pieces.append(machine.split.match(edited, at)[0])
                at += len(pieces[-1])
            # Where a piece ends with an old leaf, all after it is cut as before.
            if to_end or at == goal:
                break
        changed.append((first, last, make_leaves(pieces, machine)))
        encoded += sum(map(len, pieces))
    return edited, tree.replace(changed), encoded


def add_pattern_edits(
    docs: DataFrame, replacements: dict[str, str], text_column: str = "text", name: str = "edits"
) -> DataFrame:
    """Add the edits that replace every match of the patterns, the earlier pattern first.

    A match that overlaps one already taken is left out. Replacements may name groups.
    """

    def edits_of(text: str | None) -> list[dict]:
        taken: list[tuple[int, int, str]] = []
        used = bytearray(len(text or ""))
        for pattern, new in replacements.items():
            for match in re.finditer(pattern, text or ""):
                if not any(used[match.start() : match.end()]):
                    used[match.start() : match.end()] = b"\1" * (match.end() - match.start())
                    taken.append((*match.span(), match.expand(new)))
        return [{"start": a, "end": b, "new": new} for a, b, new in sorted(taken)]

    @F.pandas_udf("array<struct<start:int,end:int,new:string>>")
    def edits(texts: pd.Series) -> pd.Series:
        return pd.Series([edits_of(text) for text in texts])

    use_small_batches(docs.sparkSession)
    return docs.withColumn(name, edits(F.col(text_column)))


def add_leaves(docs: DataFrame, rank_file: bytes, text_column: str = "text", name: str = "leaves") -> DataFrame:
    """Count each whole text once: an array of leaves (chars, tokens), whose tokens add up to the text's.

    NULL and empty texts have no leaves. A column of the new name is replaced.
    """

    @F.pandas_udf("array<struct<chars:int,tokens:int>>")
    def count(texts: pd.Series) -> pd.Series:
        machine = transducer(rank_file, PATTERN)
        found = (make_leaves(machine.split.findall(text or ""), machine) for text in texts)
        return pd.Series([[{"chars": a, "tokens": b} for a, b in leaves] for leaves in found])

    use_small_batches(docs.sparkSession)
    # Marked so that Spark counts once, not again for each later use of the leaves.
    return docs.withColumn(name, count.asNondeterministic()(F.col(text_column)))


def recount_after_edits(
    docs: DataFrame,
    rank_file: bytes,
    edits_column: str = "edits",
    leaves_column: str | None = None,
    text_column: str = "text",
    name: str = "recount",
) -> DataFrame:
    """Bring each text and its token count up to date after edits.

    ``leaves_column`` holds the texts' leaves from ``add_leaves`` or an earlier recount;
    without it, each text is counted first. ``edits_column`` holds an array of structs
    (start, end, new): replace the code points from start to end, exclusive, in the text
    as it was before all edits. Edits must not overlap. The new column is a struct:
    ``n_tokens_before``, ``n_tokens`` of the new text, the new ``text`` and its
    ``leaves``, and ``chars_encoded``, the characters that the edits made to be encoded.
    NULL texts count as empty, NULL edits as none. A column of the new name is replaced;
    all rows stay.
    """

    @F.pandas_udf(
        "n_tokens_before long, n_tokens long, chars_encoded long, text string, "
        "leaves array<struct<chars:int,tokens:int>>"
    )
    def recount(texts: pd.Series, edits: pd.Series, *leaves: pd.Series) -> pd.DataFrame:
        machine = transducer(rank_file, PATTERN)
        rows = []
        for text, changes, *known in zip(texts, edits, *leaves, strict=True):
            text = text or ""
            if known:
                old = [(leaf["chars"], leaf["tokens"]) for leaf in (() if known[0] is None else known[0])]
            else:
                old = make_leaves(machine.split.findall(text), machine)
            before = CountTree(old)
            n_before = before.tokens
            wanted = [Edit(e["start"], e["end"], e["new"]) for e in (() if changes is None else changes)]
            new_text, tree, encoded = apply_edits(text, before, wanted, machine)
            own = [{"chars": a, "tokens": b} for a, b in tree.leaves if a]
            rows.append((n_before, tree.tokens, encoded, new_text, own))
        return pd.DataFrame(rows, columns=["n_tokens_before", "n_tokens", "chars_encoded", "text", "leaves"])

    use_small_batches(docs.sparkSession)
    columns = [text_column, edits_column] + ([leaves_column] if leaves_column else [])
    return docs.withColumn(name, recount.asNondeterministic()(*map(F.col, columns)))
