"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Most texts that a Python worker gets at once. Texts can be long, and Spark's usual 10,000 take much memory.
BATCH_ROWS = 500


def use_small_batches(spark: SparkSession) -> None:
    """Let Python workers get texts in batches of BATCH_ROWS, unless the session has smaller ones."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting, "0")) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def row_key(id_column: str, text_column: str) -> Column:
    """A repeatable key of a row, to join an operator's findings back to its documents.

    It joins the id, which may be NULL or repeated, with a hash of the text. Rows
    that agree in both have the same findings, so one finding serves them all.
    """
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text_hash")
    )


def split_words(text: str | None) -> list[bytes]:
    """The UTF-8 words between ASCII white space (space and code points 9 to 13)."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def flat_map(rows: DataFrame, function: Callable[..., tuple], names: list[str]) -> DataFrame:
    """Turn each row into any number of rows of numbers.

    ``function`` gets a row's columns but the first and returns one numpy array of
    whole numbers for each of ``names``, all of one length. Each of their elements
    becomes a row, with the first column of ``rows`` before it.
    """
    first = rows.schema[0]
    use_small_batches(rows.sparkSession)
    schema = T.StructType([first, *(T.StructField(name, T.LongType()) for name in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [column.to_pylist() for column in batch.columns[1:]]
            found = [function(*row) for row in zip(*inputs, strict=True)]
            counts = [len(arrays[0]) for arrays in found]
            if sum(counts):
                source = pa.array(np.repeat(np.arange(len(counts)), counts))
                columns = [
                    pa.array(np.concatenate([part.astype(np.int64) for part in parts]))
                    for parts in zip(*found, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(source), *columns], names=schema.names
                )

    return rows.mapInArrow(run, schema)
