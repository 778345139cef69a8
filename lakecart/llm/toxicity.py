"""Toxicity scores learnt by weak supervision.

Many simple voters look at each text: small word lists and writing patterns. A
generative label model estimates, from how they vote together over the corpus, how
accurate each voter is and how strongly pairs of voters repeat each other. Its
posterior labels train a linear classifier on hashed words, which then scores every
text. Known labels serve to find the lists' words, to start the label model and to set
the classifier's constant, so that a score of 0.5 parts toxic from clean texts best.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.texts import use_small_batches

#: Buckets of the classifier's hashed words.
BUCKETS = 2**18
#: The strongest words go to so many lists of this many words. Each further list holds as many
#: words as all before it, so few lists, and few ways to vote, are enough for any number of words.
LIST_WORDS, LISTS = 4, 12
#: Parts of the training texts, each of which is scored by a classifier trained on the others.
FOLDS = 3
#: A list's words occur in this many toxic training texts at least.
LEAST_TEXTS = 3

#: Patterns that vote beside the lists: insults aimed at a reader, shouting, masked words.
PATTERNS = {
    "aimed": re.compile(r"\b(?:you|you're|your|u)\s+(?:are\s+)?(?:an?\s+)?(?:such\s+)?\w+\s*!"),
    "threat": re.compile(r"\b(?:i will|i'll|we will|gonna)\s+(?:kill|hurt|find|destroy)\b"),
    "masked": re.compile(r"\b[a-z]+[*@#$]{2,}[a-z]+\b"),
}
LETTERS = re.compile(r"[^\W\d_]+")
#: Letters of a stem.
STEM = 5


class Model(NamedTuple):
    """What scoring needs; the lists' words are from the training sample, so its size is bounded."""

    lists: tuple[frozenset[str], ...]
    weights: np.ndarray
    bias: float


def text_terms(text: str | None) -> set[str]:
    """Distinct words of a text in lower case, and stems that many of its words share.

    A stem is a word's first five letters, marked by a hyphen. It counts if at least
    two words and one in 150 begin with it: languages with long compounds form
    insults from a few stems, and no single word of them is frequent.
    """
    words = LETTERS.findall((text or "").lower())
    stems = Counter([word[:STEM] for word in words if len(word) > STEM])
    least = max(2, len(words) / 150)
    return set(words).union([stem + "-" for stem, n in stems.items() if n >= least])


def _buckets(words: set[str]) -> np.ndarray:
    return np.array(sorted({zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS for word in words}), dtype=np.int64)


def votes(text: str | None, lists: tuple[frozenset[str], ...]) -> list[int]:
    """1 for each list with a word in the text and each pattern found, else 0."""
    words = text_terms(text)
    lower = (text or "").lower()
    return [int(not words.isdisjoint(some)) for some in lists] + [
        int(bool(pattern.search(lower))) for pattern in PATTERNS.values()
    ]


def choose_lists(texts: list[set[str]], toxic: np.ndarray) -> tuple[frozenset[str], ...]:
    """Deal words that mark toxic training texts into short lists.

    Words are taken one by one: each time the one that best tells the toxic texts
    without a chosen word from the clean ones. That passes over words which merely
    stand beside insults, as in copies of one text. A word's strength is the lower
    end of its log-odds, weighted by the texts it explains; neighbours in strength go
    to different lists. Words are taken as long as any is strong enough.
    """
    clean: Counter[str] = Counter()
    for words, label in zip(texts, toxic.tolist(), strict=True):
        if not label:
            clean.update(words)
    open_texts = [words for words, label in zip(texts, toxic.tolist(), strict=True) if label]
    n_clean, n_toxic = len(texts) - len(open_texts) + 1, len(open_texts) + 1
    left = Counter(word for words in open_texts for word in words)

    def strength(word: str) -> float:
        odds = math.log((left[word] + 0.5) / n_toxic) - math.log((clean[word] + 0.5) / n_clean)
        low = odds - 2 * math.sqrt(1 / (left[word] + 0.5) + 1 / (clean[word] + 0.5))
        return low * left[word]

    chosen: list[str] = []
    fit = list(left)
    while True:
        # Words only get weaker, so those that fail once are never looked at again.
        strengths = {word: strength(word) for word in fit if left[word] >= LEAST_TEXTS}
        fit = [word for word, value in strengths.items() if value > 0]
        if not fit:
            break
        best = max(fit, key=lambda word: (strengths[word], word))
        chosen.append(best)
        for words in open_texts:
            if best in words:
                left.subtract(words)
        open_texts = [words for words in open_texts if best not in words]
    end = LISTS * LIST_WORDS
    lists = [frozenset(chosen[i:end:LISTS]) for i in range(min(LISTS, len(chosen)))]
    while end < len(chosen):
        lists.append(frozenset(chosen[end : 2 * end]))
        end *= 2
    return tuple(lists)


def fit_label_model(seen: np.ndarray, counts: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Posterior toxicity of each vote pattern, by expectation maximisation.

    ``seen`` holds the distinct vote patterns, one a row, ``counts`` how many texts
    cast each, and ``known`` how many of the labelled texts that did are clean and
    toxic; together the labelled texts weigh as much as all others. The model gives
    each voter a rate of firing on toxic and on clean texts; a voter that doesn't
    fire abstains, and one more votes where all abstain. Voters that fire
    together more often than these rates explain are correlated: each then counts
    for less, so voters that repeat each other don't add up to false certainty.
    """
    silent = seen.sum(axis=1, keepdims=True) == 0
    fires = np.hstack([seen, silent]).astype(float)
    known = known * (counts.sum() / known.sum())
    clean, toxic = known[:, 0], known[:, 1]
    fired = counts @ fires
    together = (fires.T * counts) @ fires / (np.minimum.outer(fired, fired) + 1)
    mass, rest = toxic, clean
    for _ in range(30):
        hit = (mass @ fires + 0.5) / (mass.sum() + 1)
        false = (rest @ fires + 0.05) / (rest.sum() + 1)
        expected = np.outer(hit, hit) * mass.sum() + np.outer(false, false) * rest.sum()
        expected = expected / (mass.sum() + rest.sum()) * counts.sum()
        excess = np.clip(together - expected / (np.minimum.outer(fired, fired) + 1), 0, 1)
        np.fill_diagonal(excess, 0)
        share = 1 / (1 + excess.sum(axis=1))
        odds = np.log((mass.sum() + 0.5) / (rest.sum() + 0.5))
        odds = odds + fires @ (share * np.log(hit / false))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        mass, rest = toxic + counts * posterior, clean + counts * (1 - posterior)
    return posterior


def fit_classifier(rows: list[np.ndarray], target: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on hashed words by follow-the-regularised-leader steps.

    A word gets a weight only once its texts agree on it (``sparse``), so rare words,
    which any text has, stay at zero.
    """
    rate, sparse, flat = 0.3, 4.0, 1.0
    sums, squares, weights = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    order = np.random.default_rng(0)
    for _ in range(6):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], BUCKETS)
            score = 1 / (1 + math.exp(-min(30.0, max(-30.0, weights[at].sum()))))
            step = score - target[i]
            grown = np.sqrt(squares[at] + step * step)
            sums[at] += step - (grown - np.sqrt(squares[at])) / rate * weights[at]
            squares[at] += step * step
            limits = np.where(at == BUCKETS, 0.0, sparse)
            rest = np.sign(sums[at]) * np.maximum(np.abs(sums[at]) - limits, 0)
            weights[at] = -rest / ((1 + grown) / rate + flat)
    return weights[:BUCKETS], float(weights[BUCKETS])


def best_cut(rows: list[np.ndarray], target: np.ndarray, toxic: np.ndarray) -> float:
    """The log-odds at which the classifier's scores of texts that it hasn't seen best tell the known labels apart.

    There the share of toxic texts above the cut is highest, less the share of clean
    ones above it. Labels of one kind only give no cut, so it stays at 0.
    """
    if not 0 < toxic.sum() < len(toxic):
        return 0.0
    fold = np.random.default_rng(1).integers(FOLDS, size=len(rows))
    odds = np.zeros(len(rows))
    for part in range(FOLDS):
        seen = np.flatnonzero(fold != part)
        weights, bias = fit_classifier([rows[i] for i in seen], target[seen])
        for i in np.flatnonzero(fold == part):
            odds[i] = weights[rows[i]].sum() + bias
    order = np.argsort(-odds, kind="stable")
    caught, hit = np.cumsum(toxic[order] == 1), np.cumsum(toxic[order] == 0)
    gain = caught / caught[-1] - hit / hit[-1]
    # Only places between different scores can be cuts; the cut lies in the middle.
    above, below = odds[order][:-1], odds[order][1:]
    at = int(np.argmax(np.where(above > below, gain[:-1], -1.0)))
    return float((above[at] + below[at]) / 2)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = 8_000,
) -> Model:
    """Fit the model on labelled documents; the label model counts votes over all documents.

    About ``sample_rows`` labelled texts at most reach the driver, chosen by a hash
    of their id: they name the lists' words and are the classifier's training
    texts. NULL labels are ignored; of repeated ids all rows count. Without toxic
    labels no list has words, and all scores stay near zero.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y"))
    known = known.where("id IS NOT NULL AND y IN (0, 1)")
    share = sample_rows / max(1, known.count())
    if share < 1:
        bucket = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
        known = known.where(bucket < int(share * 1_000_000))
    sample = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .join(known, "id")
        .select("id", "text", "y")
        .toPandas()
        .sort_values(["id", "y"], kind="stable")
    )
    toxic = sample["y"].to_numpy(dtype=np.int64)
    use_small_batches(docs.sparkSession)
    # Only words of several toxic texts can enter a list; the others needn't be kept.
    seen = Counter(word for text in sample["text"][toxic == 1] for word in text_terms(text))
    marks = {word for word, n in seen.items() if n >= LEAST_TEXTS}
    texts, buckets = [], []
    for text in sample["text"]:
        terms = text_terms(text)
        texts.append(terms & marks)
        buckets.append(_buckets(terms))
    lists = choose_lists(texts, toxic)

    @F.pandas_udf("string")
    def cast(column: pd.Series) -> pd.Series:
        return pd.Series(["".join(map(str, votes(text, lists))) for text in column])

    patterns = docs.groupBy(cast(F.col(text_column)).alias("votes")).count().toPandas()
    target = np.zeros(len(toxic))
    if len(toxic):
        places = {row: i for i, row in enumerate(patterns["votes"])}
        own = [places["".join(map(str, votes(text, lists)))] for text in sample["text"]]
        known = np.zeros((len(places), 2))
        np.add.at(known, (own, toxic), 1)
        seen = np.array([[int(vote) for vote in row] for row in places])
        target = fit_label_model(seen, patterns["count"].to_numpy(dtype=float), known)[own]
        # Where all voters abstain, only the known label tells anything about the text.
        target = np.where(seen[own].any(axis=1), target, toxic)
    weights, bias = fit_classifier(buckets, target)
    return Model(lists, weights, bias - best_cut(buckets, target, toxic))


def add_toxicity(
    docs: DataFrame, model: Model, text_column: str = "text", name: str = "toxicity"
) -> DataFrame:
    """Add each whole text's toxicity score from 0 to 1; higher is likelier toxic.

    Texts without words, NULL ones too, score near 0. A column of the new name is
    replaced; all rows stay.
    """
    weights, bias = model.weights, model.bias

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = map(text_terms, texts)
        odds = [weights[_buckets(terms)].sum() + bias if terms else -np.inf for terms in found]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, dtype=float), -30, 30))))

    use_small_batches(docs.sparkSession)
    return docs.withColumn(name, score(F.col(text_column)))
