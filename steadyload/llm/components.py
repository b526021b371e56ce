"""Connected components of a link table, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steadyload.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node in ``links`` (``a``, ``b``).

    Each round, a node takes the smallest root among its neighbours and then
    its root's root, so chains shrink by half and stars end in two rounds.
    Every round is a written table. Links with a null end are left out.
    """
    links = links.filter("a is not null and b is not null and a <> b")
    both = staged(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = staged(roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next")), "roots")
        if not lower.filter("next < root").limit(1).count():
            break
        jumps = lower.select(F.col("node").alias("next"), F.col("next").alias("jump"))
        roots = staged(lower.join(jumps, "next", "left").select("node", F.least("next", "jump").alias("root")), "roots")
    return roots
