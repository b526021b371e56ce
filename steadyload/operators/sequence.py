"""Row numbers within groups that stay balanced when one group is huge.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts every row of a group
in one task; a group holding a third of the table would be one task holding
a third of the table. Here rows are range-partitioned on ``(g, o)`` so a big
group spans many tasks, each task numbers its own slice, and a small table of
per-slice counts (groups x slices, independent of the row count) turns local
numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steadyload.operators.writes import stage


def balanced_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "seq",
    slices: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: 1, 2, ... per ``group`` in ``order``.

    ``order`` must make rows of a group unique, as a row number needs.
    """
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(slices, *[F.col(g) for g in group], *order_cols)
    # Range bounds are sampled anew for each plan, so both uses below read one written copy.
    sliced = stage(ranged.withColumn("__slice", F.spark_partition_id()), "row-slices")
    local = Window.partitionBy(*group, "__slice").orderBy(*order_cols)
    numbered = sliced.withColumn("__local", F.row_number().over(local))
    per_slice = numbered.groupBy(*group, "__slice").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return (
        numbered.join(offsets.select(*group, "__slice", "__offset"), [*group, "__slice"])
        .withColumn(name, (F.col("__local") + F.col("__offset")).cast("bigint"))
        .drop("__slice", "__local", "__offset")
    )
