"""Finding the few rows that a join or a count concerns, while all others stay where they are.

Where a small batch meets a large table, most of the table's rows have no counterpart.
Dealing them out to learn that moves the whole table. Here the hashes that do have one
are marked in a table of bits instead, which every task gets a copy of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that mark hashes, in words of 64. They bound what is copied to a task, to some 40 MB.
BITS = 1 << 26


def mark_possible(rows: DataFrame, value: Column, hashes: DataFrame, name: str = "_possible") -> DataFrame:
    """Add a boolean column that is false only where ``value`` isn't among ``hashes``.

    ``hashes`` has one column of 64-bit hashes, repeats allowed. Hashes share bits, so
    some rows are marked without need, and more of them the more hashes there are.
    Callers therefore treat marked rows exactly.
    """
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(BITS))
    words = (
        hashes.select(F.shiftright(bit, 6).alias("_word"), (bit % 64).cast("int").alias("_place"))
        .groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, _place)")).alias("_bits"))
    )
    own = F.pmod(value, F.lit(BITS))
    marked = F.coalesce(F.getbit("_bits", (own % 64).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(words), F.shiftright(own, 6) == F.col("_word"), "left")
    return joined.select(*rows.columns, marked.alias(name))
