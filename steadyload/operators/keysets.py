"""A batch's keys in about a byte each, to search a large table for them.

Joining a large table with a batch's keys either sends all keys to every
executor or shuffles the table. Here only a bit pattern of the keys (a Bloom
filter) is sent. Rows that it rules out have none of the keys; the few others
are compared with the keys themselves, so every answer is exact. A few keys are
sent as they are, which saves a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many keys need no pattern.
FEW_KEYS = 10_000
#: Bits of the pattern for each key, and how many of them a key sets: about one row in 25 passes by chance.
BITS_PER_KEY, BITS_SET = 8, 3
#: 64-bit words of the pattern in one row.
ROW_WORDS = 1024


@dataclass(frozen=True)
class KeySet:
    """A batch's ``keys`` (only key columns) and, unless they are few, their bit pattern."""

    keys: DataFrame
    pattern: DataFrame | None = None
    words: int = 0

    def maybe(self, rows: DataFrame) -> DataFrame:
        """All of ``rows`` that have one of the keys, and others that the pattern can't rule out."""
        return rows if self.pattern is None else self._tested(rows, True)

    def shuffled(self, batch: DataFrame) -> DataFrame:
        """The batch, or columns of it, to join with :meth:`maybe` rows: not sent to every executor unless it has few keys."""
        return batch if self.pattern is None else batch.hint("merge")

    def without(self, rows: DataFrame) -> DataFrame:
        """Exactly those of ``rows`` that have none of the keys. Null keys equal nothing."""
        columns = self.keys.columns
        if self.pattern is None:
            return rows.join(self.keys, columns, "left_anti")
        # Spark would move an anti join ahead of the pattern, and shuffle all rows.
        held = self.shuffled(self.keys.withColumn("__held", F.lit(True)))
        near = self.maybe(rows).join(held, columns, "left").filter("__held is null").select(*rows.columns)
        return self._tested(rows, False).unionByName(near)

    def _tested(self, rows: DataFrame, passing: bool) -> DataFrame:
        word, bits = _place([F.col(c) for c in self.keys.columns], self.words)
        placed = rows.withColumns({"__word": word, "__bits": bits}).withColumn("__row", F.floor(F.col("__word") / ROW_WORDS))
        held = F.get("__pattern", (F.col("__word") % ROW_WORDS).cast("int")).bitwiseAND(F.col("__bits")) == F.col("__bits")
        return placed.join(F.broadcast(self.pattern), "__row").filter(held if passing else ~held).select(*rows.columns)


def _place(keys: Sequence[Column], words: int) -> tuple[Column, Column]:
    """The word of the pattern that stands for a key, and the bits that the key sets in it."""
    spread = F.xxhash64(F.lit("bits"), *keys)
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
    bits = bit(0)
    for i in range(1, BITS_SET):
        bits = bits.bitwiseOR(bit(i))
    return F.pmod(F.xxhash64(*keys), F.lit(words)), bits


def key_set(keys: DataFrame, count: int, table: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> KeySet:
    """The :class:`KeySet` of about ``count`` keys, to search ``table``; ``keep`` stores its pattern."""
    if count <= FEW_KEYS:
        return KeySet(keys)
    words = ROW_WORDS * max(1, math.ceil(count * BITS_PER_KEY / 64 / ROW_WORDS))
    # Equal numbers of other types have other hashes.
    word, bits = _place([F.col(c).try_cast(table.schema[c].dataType) for c in keys.columns], words)
    every = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    filled = keys.select(word.alias("word"), bits.alias("bits")).unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    pattern = filled.groupBy(F.floor(F.col("word") / ROW_WORDS).alias("__row")).agg(
        F.array_sort(F.collect_list(F.struct("word", "bits"))).getField("bits").alias("__pattern")
    )
    return KeySet(keys, keep(pattern, "key-pattern"), words)
