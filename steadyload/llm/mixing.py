"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed position: a hash of its id. A source that may give
1.4 times its size gives every document once and, a second time, those whose
position lies below a threshold. The threshold comes from a histogram of words
by source and position bucket: the buckets below the budget are in, and only
the bucket that crosses it is split again, until it holds one document. No
source is sorted. A larger budget moves the threshold up, so its choice
contains the smaller one's but for the single document that fills the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steadyload.llm.staging import staged

POSITION_BITS = 60
#: Bits by which a boundary bucket is split: 1,024 buckets each time.
LEVEL_BITS = 10


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole passes ``whole`` and the ``rest`` of the budget.

    Sources in code point order, null last, take the weights in turn and share
    the size of all documents. No target exceeds ``repeats`` times its source;
    what is over goes to the others by weight. That is one level of words per
    weight for all sources below their limit. The windows run over one row per
    source.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_ratio", "place")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    shares = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("weight", F.element_at(shares, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(repeats))
        .withColumn("limit_ratio", F.col("limit") / F.col("weight"))
    )
    levels = sources.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))),
    ).withColumn("step", F.row_number().over(by_limit))
    fitting = F.when(F.col("level") <= F.col("limit_ratio") * (1 + 1e-12), F.struct("step", "level"))
    target = F.least(F.col("limit"), F.min(fitting).over(everything)["level"] * F.col("weight"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (
        levels.withColumn("target", target)
        .withColumn("whole", whole.cast("bigint"))
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .select("source", "source_size", "target", "whole", "rest")
    )


def thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the position ``threshold`` below which documents fit ``rest``, and what is left of it.

    ``sizes`` has ``source``, ``size`` and ``position``. Each pass reads only
    rows of the buckets it splits.
    """
    found = budgets.select("source", "rest", F.lit(0).cast("bigint").alias("cell"), F.lit(2).cast("bigint").alias("rows"))
    bits = 0
    while bits < POSITION_BITS:
        inside = sizes.alias("s").join(
            found.alias("f"),
            F.col("s.source").eqNullSafe(F.col("f.source")) & (F.shiftright("position", POSITION_BITS - bits) == F.col("cell")),
        )
        bits += LEVEL_BITS
        histogram = inside.groupBy("s.source", "rest", F.shiftright("position", POSITION_BITS - bits).alias("cell")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")
        )
        upto = Window.partitionBy("source").orderBy("cell")
        summed = histogram.withColumn("reach", F.sum("size").over(upto))
        crossing = F.when(F.col("reach") > F.col("rest"), F.struct("cell", "reach", "size", "rows"))
        boundary = summed.groupBy("source", "rest").agg(
            F.min(crossing).alias("hit"), F.max("cell").alias("last"), F.max("reach").alias("all")
        )
        found = staged(
            boundary.select(
                "source",
                F.coalesce(F.col("rest") - F.col("hit.reach") + F.col("hit.size"), F.col("rest") - F.col("all")).alias("rest"),
                F.coalesce("hit.cell", F.col("last") + 1).alias("cell"),
                F.coalesce("hit.rows", F.lit(0)).alias("rows"),
            ),
            "mix-boundary",
        )
        widest = found.agg(F.max("rows")).first()[0]
        if widest is None or widest <= 1:
            break
        # Buckets without a crossing are done; their cell lies past their last row and matches nothing more.
        done = found.filter("rows <= 1").select("source", "rest", F.shiftleft("cell", POSITION_BITS - bits).alias("threshold"))
        finished = done if bits == LEVEL_BITS else finished.unionByName(done)
        found = found.filter("rows > 1")
    rest = found.select("source", "rest", F.shiftleft("cell", POSITION_BITS - bits).alias("threshold"))
    return rest if bits == LEVEL_BITS else finished.unionByName(rest)


def position(key: str) -> Column:
    """The document's fixed place between 0 and 2**60."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("mix")), 64 - POSITION_BITS)


def same_source(left: str, right: str) -> Column:
    return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))


def mix_plan(sizes: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """One row per source: its budget, and ``whole``, ``threshold`` and ``filler`` that say what it gives.

    The filler is the position of the document beyond the threshold whose size
    comes nearest to what is left of the budget.
    """
    budgets = staged(source_targets(sizes, weights, repeats), "mix-budgets")
    limits = staged(thresholds(sizes, budgets), "mix-thresholds")
    gap = F.abs(F.col("size") - F.col("rest"))
    nearest = F.min(F.when((F.col("size") > 0) & (gap < F.col("rest")), F.struct(gap.alias("gap"), "position")))
    beyond = sizes.alias("s").join(limits.alias("l"), same_source("s", "l") & (F.col("position") >= F.col("threshold")))
    fillers = beyond.groupBy("s.source").agg(nearest["position"].alias("filler"))
    return staged(
        budgets.alias("b")
        .join(limits.alias("l"), same_source("b", "l"), "left")
        .join(fillers.alias("f"), same_source("b", "f"), "left")
        .select("b.source", "source_size", "target", "whole", "threshold", "filler"),
        "mix-plan",
    )


def copies(place: Column, repeats: int, plan: str = "p") -> Column:
    """How often a document at this place is taken, from the columns of its source's plan."""
    again = F.coalesce(place < F.col(f"{plan}.threshold"), F.lit(False)) | F.coalesce(place == F.col(f"{plan}.filler"), F.lit(False))
    return F.least(F.col(f"{plan}.whole") + again.cast("bigint"), F.lit(repeats).cast("bigint"))


def document_sizes(documents: DataFrame, key: str, text: str) -> DataFrame:
    columns = F.col(key).alias("key"), F.col("source"), word_count(text).alias("size"), position(key).alias("position")
    return staged(documents.select(*columns), "mix-sizes")


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``key``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``copies`` says how often the mix takes the document, ``taken`` how many
    words that is. A source ends within one document of its target, mostly
    much nearer. Null texts have size 0, and a null source is a source. Rows
    that repeat a key are taken alike. An empty table gives an empty result.
    """
    sizes = document_sizes(documents, key, text)
    plan = mix_plan(sizes, weights, repeats)
    return (
        sizes.alias("s")
        .join(plan.alias("p"), same_source("s", "p"))
        .select(F.col("key").alias(key), "size", "source_size", "target", copies(F.col("position"), repeats).alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mixed_documents(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The mix itself: ``documents`` with each row as often as :func:`mix_sources` takes it.

    The plan has a row per source, so the texts are not exchanged for it.
    """
    plan = mix_plan(document_sizes(documents, key, text), weights, repeats)
    times = plan.withColumnsRenamed({"source": "__source"}).select("__source", F.struct("whole", "threshold", "filler").alias("__plan"))
    return (
        documents.join(times, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies(position(key), repeats, "__plan").cast("int"))))
        .select(*documents.columns)
    )
