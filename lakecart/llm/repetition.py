"""Quality rules on repetition: how much of a text lies in repeated lines and word runs.

For several lengths n, every run of n words gets a rolling hash; runs whose hash
occurs more than once in the text are repeated. The rules limit the share of the
words' characters inside repeated runs and inside repeated lines.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.texts import use_small_batches

#: Largest share of characters inside repeated runs of so many words.
MOST_IN_REPEATS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines that equal an earlier line.
MOST_IN_LINES = 0.20
#: Texts of fewer words fail, and those with a larger share of words in repeated runs of BASE_RUN.
LEAST_WORDS, MOST_REPEATED_WORDS, BASE_RUN = 10, 0.20, 5

#: An odd factor for rolling hashes modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")


def _in_repeats(ids: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each run length, which words lie in a run that occurs twice or more."""
    flags = {}
    hashes = np.zeros(len(ids), dtype=np.uint64)
    for n in range(1, min(max(lengths), len(ids)) + 1):
        # The hash of n words from that of n - 1 words and one word more.
        hashes = hashes[: len(ids) - n + 1] * BASE + ids[n - 1 :]
        if n in lengths:
            order = np.argsort(hashes, kind="stable")
            same = hashes[order[1:]] == hashes[order[:-1]]
            repeated = np.zeros(len(hashes), dtype=bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            edges = np.zeros(len(ids) + 1, dtype=np.int64)
            edges[: len(hashes)] += repeated
            edges[n : n + len(hashes)] -= repeated
            flags[n] = np.cumsum(edges[:-1]) > 0
    return flags


def measure(text: str | None) -> dict:
    """Counts and the verdict for one text; see :func:`add_repetition`."""
    text = text or ""
    words = WORD.findall(text)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    chars = int(sizes.sum())
    numbers: dict[str, int] = {}
    ids = np.fromiter(
        (numbers.setdefault(word, len(numbers)) for word in words), np.uint64, len(words)
    )
    # Spread the word numbers over 64 bits, so that sums of them don't meet by chance.
    ids = (ids + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    ids = (ids ^ (ids >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    ids ^= ids >> np.uint64(29)

    lines, n_dup_lines, chars_in_lines = set(), 0, 0
    for line in text.split("\n"):
        if line in lines:
            n_dup_lines += 1
            chars_in_lines += sum(map(len, WORD.findall(line)))
        elif WORD.search(line):
            lines.add(line)

    flags = _in_repeats(ids, sorted({BASE_RUN, *MOST_IN_REPEATS}))
    shares = {n: float(sizes[f].sum()) / chars for n, f in flags.items()}
    n_repeated = int(flags[BASE_RUN].sum()) if BASE_RUN in flags else 0
    failed = len(words) < LEAST_WORDS or n_repeated > MOST_REPEATED_WORDS * len(words)
    clean = all(shares.get(n, 0.0) <= most for n, most in MOST_IN_REPEATS.items())
    return {
        "n_words": len(words),
        "word_chars": chars,
        "n_symbols": len(SYMBOL.findall(text)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeated,
        "repeat_share": max(shares.values(), default=0.0),
        "line_share": chars_in_lines / chars if chars else 0.0,
        "base_failed": failed,
        "kept": not failed and clean and chars_in_lines <= MOST_IN_LINES * chars,
    }


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_share double, line_share double, base_failed boolean, kept boolean"
)


def add_repetition(docs: DataFrame, text_column: str = "text", name: str = "quality") -> DataFrame:
    """Add each whole text's repetition measures and verdict as a struct.

    Fields: ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in five-word runs found twice or more;
    ``repeat_share``, the largest share of characters in repeated runs of five to
    ten words; ``line_share``, that in repeated lines; ``base_failed``, true for
    under ten words or over a fifth of them repeated; and ``kept``, true if no rule
    fails. NULL and empty texts have no words, so they fail. A column of the new
    name is replaced; all rows stay.
    """

    @F.pandas_udf(MEASURES)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(text) for text in texts])

    use_small_batches(docs.sparkSession)
    return docs.withColumn(name, of(F.col(text_column)))
