"""Finds stretches of text that repeat themselves periodically, and collapses them.

A run is a stretch of words that repeats with some period and can't be extended. By
the runs theorem, every run has a Lyndon word as its period that is also the longest
Lyndon word from its place on, in one of two opposite orders of the words. So each
place offers two candidates, whose ends follow from the next smaller suffix. How far
a candidate's period goes on to the right and left is the longest common extension
of two places, in the text and in its reversal. A suffix tree of each, built by
Ukkonen's method, answers that in constant time: it is the depth at which the tour
around the tree turns between the two leaves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.texts import split_words, use_small_batches

#: Fewest words of a run.
LEAST_WORDS = 12
#: A run with period q repeats its words but the last q, so words in a row that repeat somewhere.
LEAST_REPEATED = LEAST_WORDS // 2


class SuffixTree:
    """A suffix tree of positive word numbers that answers longest common extensions.

    ``order`` holds the suffixes in ascending order, the empty one first.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words) + 1
        self.base = int(words.max(initial=0)) + 1
        self._build([*words.tolist(), 0])
        self.order, turns = self._tour(upwards=True)
        self.rank = np.empty(self.size, dtype=np.int64)
        self.rank[self.order] = np.arange(self.size)
        # The lowest of the 2^k turns from each one on, for each k.
        self.lowest = [np.array(turns, dtype=np.int32)]
        while 2 ** len(self.lowest) <= self.size:
            last, step = self.lowest[-1], 2 ** (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def _build(self, text: list[int]) -> None:
        """Ukkonen's method: add the words one by one, splitting edges where suffixes part.

        An edge is a stretch of the text, named by its lower node: from ``begin`` to
        where the node's children begin. Leaves go on to the text's end.
        """
        base, end = self.base, len(text)
        begin, until, link, depth, suffix = [0], [0], [0], [0], [-1]
        children: dict[int, int] = {}
        node = length = edge = waiting = leaves = 0
        for i, word in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * base + text[edge]
                child = children.get(key)
                if child is not None:
                    size = (i + 1 if until[child] == end else until[child]) - begin[child]
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    place = begin[child]
                    if text[place + length] == word:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    # Split the edge, and hang a leaf for the new word between its halves.
                    parent = len(begin)
                    begin.append(place)
                    until.append(place + length)
                    link.append(0)
                    depth.append(depth[node] + length)
                    suffix.append(-1)
                    children[key] = parent
                    begin[child] = place + length
                    children[parent * base + text[place + length]] = child
                    key = parent * base + word
                else:
                    parent = node
                children[key] = len(begin)
                begin.append(i)
                until.append(end)
                link.append(0)
                depth.append(end - leaves)
                suffix.append(leaves)
                leaves += 1
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent if parent != node else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.depth, self.suffix = depth, suffix
        self.keys = np.fromiter(children, dtype=np.int64, count=len(children))
        self.nodes = np.fromiter(children.values(), dtype=np.int64, count=len(children))

    def _tour(self, upwards: bool) -> tuple[np.ndarray, list[int]]:
        """The leaves' suffixes in the tour's order, and the depth at which it turned to each.

        Children are visited by rising or falling first words; a text's end comes first in both.
        """
        parents, words = np.divmod(self.keys, self.base)
        by_word = np.lexsort((words if upwards else -words * (words > 0) - self.base * (words == 0), parents))
        children = self.nodes[by_word].tolist()
        bounds = np.searchsorted(parents[by_word], np.arange(len(self.depth) + 1)).tolist()
        depth, suffix = self.depth, self.suffix
        order, turns, turn, path = [], [], 0, [(0, 0)]
        while path:
            node, came = path.pop()
            if came >= 0:
                turn = came
            if suffix[node] >= 0:
                order.append(suffix[node])
                turns.append(turn)
                continue
            first, last = bounds[node], bounds[node + 1]
            path += [(child, depth[node]) for child in children[last - 1 : first : -1]]
            # The way down to a first child turns nowhere.
            path.append((children[first], -1))
        return np.array(order), turns

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at each two different places have in common."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            some = level == k
            lowest = self.lowest[k]
            found[some] = np.minimum(lowest[first[some]], lowest[last[some] + 1 - 2**k])
        return found

    def next_smaller(self, upwards: bool) -> np.ndarray:
        """For each place but the end, the next one whose suffix is smaller in that order of words."""
        order = self.order if upwards else self._tour(upwards)[0]
        rank = np.empty(self.size, dtype=np.int64)
        rank[order] = np.arange(self.size)
        ranks, after = rank.tolist(), [0] * self.size
        for i in range(self.size - 2, -1, -1):
            j = i + 1
            while ranks[j] > ranks[i]:
                j = after[j]
            after[i] = j
        return np.array(after[:-1], dtype=np.int64)


def runs_of(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of at least so many words, as rows (start, length, period) by start and period."""
    n = len(words)
    forward, backward = SuffixTree(words), SuffixTree(words[::-1])
    found = []
    for upwards in (True, False):
        begin, after = np.arange(n), forward.next_smaller(upwards)
        left = backward.common(n - begin, n - after)
        length = after - begin + left + forward.common(begin, after)
        found.append(np.stack([begin - left, length, after - begin], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(least, 2 * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches whose words all lie in sequences of LEAST_REPEATED words that occur again.

    A run lies in one of them as a whole, so only these need suffix trees.
    """
    if len(words) < LEAST_WORDS:
        return []
    grams = words.astype(np.uint64)
    for place in range(1, LEAST_REPEATED):
        grams = grams[: len(words) - place] * np.uint64(0x9E3779B97F4A7C15) + words[place:].astype(np.uint64)
        grams ^= grams >> np.uint64(29)
    _, group, count = np.unique(grams, return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    again = np.flatnonzero(count[group] > 1)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + LEAST_REPEATED, -1)
    covered = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
    begins, ends = np.flatnonzero(np.diff(covered)).reshape(-1, 2).T
    return [(b, e) for b, e in zip(begins.tolist(), ends.tolist(), strict=True) if e - b >= LEAST_WORDS]


def find_runs(words: list[bytes]) -> np.ndarray:
    """The runs of a text's words, as rows (start, length, period) by start and period."""
    numbers = pd.factorize(np.array(words, dtype=object))[0] + 1 if words else np.empty(0, dtype=np.int64)
    found = [np.empty((0, 3), dtype=np.int64)]
    for begin, end in repeated_stretches(numbers):
        found.append(runs_of(pd.factorize(numbers[begin:end])[0] + 1) + [begin, 0, 0])
    return np.concatenate(found)


def collapse_runs(docs: DataFrame, text_column: str = "text", name: str = "runs") -> DataFrame:
    """Find each whole text's periodic runs, and leave one period of each.

    The new column is a struct. ``found`` has all runs of at least LEAST_WORDS words
    and two periods, as structs (start, length, period) in words, by start and period.
    ``text`` has the words that no run repeats, joined by one space: a word goes if
    any run has it after its first period. Words are what ASCII white space parts.
    NULL and empty texts have no runs and leave an empty text. A column of the new
    name is replaced; all rows and other columns stay.
    """

    @F.pandas_udf("found array<struct<start:long,length:long,period:long>>, text string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            runs = find_runs(words)
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            left = b" ".join([word for word, stays in zip(words, kept.tolist(), strict=True) if stays])
            found = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.tolist()]
            rows.append((found, left.decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["found", "text"])

    use_small_batches(docs.sparkSession)
    return docs.withColumn(name, find.asNondeterministic()(F.col(text_column)))
