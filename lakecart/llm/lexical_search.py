"""Ranked search of all documents for the terms of many queries, skipping what can't rank.

Scores are sums of each term's impact. Tasks invert blocks of documents: a term's list
has the documents that hold it and their impacts. Before a block is searched, the
lists of frequent terms that stand next to each other in a query are intersected, and
their joint maximum impact is kept. For a growing set of a query's weakest terms, these
joint maxima give a lower bound on what they can add together than each term's own
maximum does. As long as that can't reach the query's worst result so far, documents
that hold no other term are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from lakecart.llm.texts import use_small_batches
from lakecart.session import scratch_path

#: Turns ASCII letters to lower case and all other ASCII characters but digits to spaces.
TERM_BYTES = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))
#: Documents of a block, and queries that are searched for together.
BLOCK_DOCS, QUERIES_AT_ONCE = 4096, 5000
#: Terms of one in so many documents are frequent enough for joint maxima.
FREQUENT = 50


def terms_of(text: str | None) -> list[bytes]:
    """Terms in the text's order: stretches of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class Query(NamedTuple):
    """A query's terms by rising weight, and for each but the first its pair with the one before, or -1."""

    item: object
    terms: np.ndarray
    pairs: np.ndarray


class Block:
    """The term lists of some documents.

    ``terms``, ``docs`` and ``impacts`` have one element for each term of a document.
    ``pairs`` are the two terms of each pair that gets a joint maximum.
    """

    def __init__(self, size: int, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, pairs: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.size, self.docs, self.impacts = size, docs[order], impacts[order]
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, dtype=np.int64)
        np.maximum.at(self.highest, terms, impacts)
        self.joint = np.empty(len(pairs) + 1, dtype=np.int64)
        dense = np.zeros(size, dtype=np.int64)
        for i, (a, b) in enumerate(pairs.tolist()):
            docs, impacts = self.list(a)
            dense[docs] = impacts
            others, more = self.list(b)
            both = (dense[others] + more).max(initial=0)
            self.joint[i] = max(both, self.highest[a])
            dense[docs] = 0

    def list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a term, and its impacts there."""
        some = slice(self.bounds[term], self.bounds[term + 1])
        return self.docs[some], self.impacts[some]

    def most(self, query: Query) -> list[int]:
        """For each number of the query's weakest terms, the most that they can add to a score."""
        single = self.highest[query.terms].tolist()
        joint = np.where(query.pairs < 0, np.iinfo(np.int64).max // 2, self.joint[query.pairs]).tolist()
        most = [0]
        for i, own in enumerate(single):
            most.append(min(most[i] + own, most[i - 1] + joint[i]) if i else own)
        return most

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least``, which is above 0, and their scores."""
        most = self.most(query)
        needed = sum(bound < least for bound in most) - 1
        scores = np.zeros(self.size, dtype=np.int64)
        for term in query.terms[needed:]:
            docs, impacts = self.list(term)
            scores[docs] += impacts
        found = np.flatnonzero(scores)
        for i in range(needed - 1, -1, -1):
            found = found[scores[found] + most[i + 1] >= least]
            docs, impacts = self.list(query.terms[i])
            if not len(found) or not len(docs):
                continue
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            held = docs[at] == found
            scores[found[held]] += impacts[at[held]]
        found = found[scores[found] >= least]
        return found, scores[found]


def _best(hits: list[tuple[int, object]], k: int) -> list[tuple[int, object]]:
    """The k best (score, id), equal scores by id, NULL first."""
    return sorted(hits, key=lambda hit: (-hit[0], hit[1] is not None, hit[1]))[:k]


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document how many terms it has (n), and how often each known one (terms, counts)."""
    schema = T.StructType(
        [
            T.StructField("id", docs.schema["id"].dataType),
            T.StructField("n", T.LongType()),
            T.StructField("terms", T.ArrayType(T.IntegerType())),
            T.StructField("counts", T.ArrayType(T.IntegerType())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                words = terms_of(text)
                known = Counter(map(numbers.get, words))
                known.pop(None, None)
                rows.append((len(words), list(known), list(known.values())))
            n, terms, counts = zip(*rows, strict=True) if rows else ((), (), ())
            numbers_type = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(terms, numbers_type), pa.array(counts, numbers_type)],
                names=schema.names,
            )

    return docs.mapInArrow(run, schema)


def _plan_queries(
    items: list[tuple[object, set[bytes]]], numbers: dict[bytes, int], held_by: np.ndarray, n_docs: int
) -> tuple[list[Query], np.ndarray]:
    """The queries with their terms in order, and the pairs of frequent neighbours in them."""
    pairs: dict[tuple[int, int], int] = {}
    queries = []
    for item, words in items:
        terms = sorted((numbers[word] for word in words), key=lambda term: (-held_by[term], term))
        own = [-1] * len(terms)
        for i, pair in enumerate(zip(terms, terms[1:], strict=False), 1):
            if held_by[pair[1]] * FREQUENT >= n_docs:
                own[i] = pairs.setdefault(pair, len(pairs))
        queries.append(Query(item, np.array(terms, dtype=np.int64), np.array(own, dtype=np.int64)))
    return queries, np.array(list(pairs), dtype=np.int64).reshape(-1, 2)


def _search_group(docs: DataFrame, items: list[tuple[object, set[bytes]]], schema: T.StructType, k: int) -> DataFrame:
    """The k best documents that each task finds for each item, in the columns item, id and score."""
    spark = docs.sparkSession
    numbers = {word: i for i, word in enumerate(sorted(set().union(*(words for _, words in items))))}
    path = scratch_path(spark, "terms")
    _count_terms(docs, numbers).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = np.zeros(len(numbers), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = n
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], dtype=np.int64
    )
    queries, pairs = _plan_queries(items, numbers, held_by, n_docs)
    arrow_types = [to_arrow_type(field.dataType) for field in schema]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Block]]:
        for some in _gather(batches, BLOCK_DOCS):
            ids = some.column("id").to_pylist()
            terms, counts = (some.column(name).combine_chunks() for name in ("terms", "counts"))
            place = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            terms, counts = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
            # A long document's terms count for less.
            length = 50 + (50 * some.column("n").to_numpy() * n_docs) // max(1, all_terms)
            impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * length[place]))
            yield ids, Block(len(ids), terms, place, impacts, len(weights), pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, object]]] = [[] for _ in queries]
        for ids, block in blocks(batches):
            for i, query in enumerate(queries):
                least = best[i][-1][0] if len(best[i]) == k else 1
                found, scores = block.search(query, least)
                if len(found) > k:
                    enough = scores >= np.partition(scores, -k)[-k]
                    found, scores = found[enough], scores[enough]
                if len(found):
                    new = zip(scores.tolist(), (ids[place] for place in found.tolist()), strict=True)
                    best[i] = _best([*best[i], *new], k)
        hits = [(query.item, doc, score) for query, some in zip(queries, best, strict=True) for score, doc in some]
        if hits:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type=kind) for column, kind in zip(zip(*hits, strict=True), arrow_types, strict=True)],
                names=schema.names,
            )

    return counted.mapInArrow(run, schema)


def _gather(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Join small batches into tables of about so many rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
) -> DataFrame:
    """The k best documents for each query: (query id, rank, document id, score).

    A document's score is the sum over the query's terms, once each, of the term's
    weight (higher the fewer documents hold it) times a share that grows with its
    count in the document and falls with the document's length, all in whole
    numbers. Documents without any of the terms are no results, so a query may have
    fewer than k or none. Equal scores rank by document id, NULL first, and repeated
    rows of a document rank one by one. Rows of one query id are one query with the
    terms of all; NULL is an id like any other. NULL texts have no terms.

    Queries are searched for in groups of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_id_column).alias("item"), F.col(text_column).alias("text")).orderBy("item")
    by_item = groupby(asked.toLocalIterator(), key=lambda row: row["item"])
    items = ((item, set().union(*(terms_of(row["text"]) for row in some))) for item, some in by_item)
    path = scratch_path(spark, "hits")
    schema = T.StructType([asked.schema["item"], rows.schema["id"], T.StructField("score", T.LongType())])
    spark.createDataFrame([], schema).write.parquet(path)
    for group in batched(items, QUERIES_AT_ONCE):
        _search_group(rows, list(group), schema, k).write.mode("append").parquet(path)
    hits = spark.read.schema(schema).parquet(path)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    return (
        hits.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("item").alias(query_id_column), "rank", F.col("id").alias(id_column), "score")
    )
