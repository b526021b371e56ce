"""Sharding by weighted rendezvous hashing of a stable record key.

Each shard draws a number from the record's key and the shard's own number;
the record goes to the highest draw. The key and the shards decide, nothing
else, so a rerun agrees, and a further shard only takes rows into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a shard that are numbered side by side.
BLOCKS = 1024


def draw(key: Column, shard: int, weight: float) -> Column:
    """The shard's draw for the key: ``-weight / ln(u)`` with u uniform in (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
    return F.struct((F.lit(-float(weight)) / F.log((bits + 0.5) / F.lit(float(1 << 53)))).alias("draw"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the key; a shard's share of keys follows its weight."""
    draws = [draw(key, shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_shards(records: DataFrame, key: str, weights: Sequence[float], blocks: int = BLOCKS) -> DataFrame:
    """``records`` plus ``shard`` and ``slot``, the row's place in its shard without gaps from 0.

    Columns of these names are replaced. Null keys share one shard. Rows that
    repeat a key share its shard and take slots of their own.

    A shard's rows are numbered in ``blocks`` parts at once. The parts' sizes,
    ``shards x blocks`` rows at most, are broadcast to shift each part behind
    the ones before it.
    """
    records = records.drop("shard", "slot")
    columns = records.columns
    placed = records.withColumns(
        {"shard": shard_of(F.col(key), weights), "__block": F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(blocks))}
    )
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.groupBy("shard", "__block")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select("shard", "__block", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__shift"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "__block").orderBy(key))
    return (
        placed.withColumn("__place", place)
        .join(F.broadcast(shifts), ["shard", "__block"])
        .select(*columns, "shard", (F.col("__shift") + F.col("__place") - 1).cast("bigint").alias("slot"))
    )
