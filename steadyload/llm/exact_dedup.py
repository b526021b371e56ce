"""Exact de-duplication with an extendible-hash index kept in shared files.

The index has one record per document: the normalised text, its 64-bit hash
and its digest. A directory of hash prefixes doubles until no bucket holds
more than ``bucket_entries`` keys; a bucket that was small enough earlier
keeps its shorter prefix. Each bucket has one owner task, and owners hold
consecutive key ranges. Only keys with several records go on: their texts are
chained per key and compared byte by byte, so two texts that share a hash
stay apart. A large group of copies shrinks to one record in each task before
anything is exchanged for the comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyload.llm.staging import staged

BUCKET_ENTRIES = 1 << 20


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; a null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def prefix(depth: int, column: str = "hash") -> Column:
    """The first ``depth`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(column, 64 - depth) if depth else F.lit(0).cast("bigint")


def directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """``cell`` (a prefix of the full depth), its ``bucket``; and that depth.

    ``keys`` has one row per distinct ``hash``. Distinct 64-bit hashes always
    part at some depth, so the doubling ends.
    """
    depth = max(1, math.ceil(math.log2(max(keys.count(), 1) / bucket_entries)))
    while True:
        cells = keys.groupBy(prefix(depth).alias("cell")).agg(F.count(F.lit(1)).alias("entries"))
        if (cells.agg(F.max("entries")).first()[0] or 0) <= bucket_entries:
            break
        depth += 1
    cells = staged(cells, "dedup-cells")
    fits = (
        cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("local_depth"))
        .withColumn("head", F.expr(f"shiftright(cell, {depth} - local_depth)"))
        .groupBy("local_depth", "head")
        .agg(F.sum("entries").alias("entries"), F.collect_list("cell").alias("cells"))
        .filter(F.col("entries") <= bucket_entries)
    )
    first_cell = F.expr(f"shiftleft(head, {depth} - local_depth)")
    buckets = (
        fits.select("local_depth", first_cell.alias("bucket"), F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.min_by("bucket", "local_depth").alias("bucket"))
    )
    return buckets, depth


def exact_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their :func:`normalised` forms are. The row with the
    smallest key stays (a null key counts as smallest); when rows repeat that
    key too, one of them stays. Null texts equal empty ones, and an empty
    table gives an empty result. Other columns are ignored.
    """
    records = (
        documents.select(F.col(key).alias("key"), normalised(text).alias("body"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("hash", F.xxhash64("body"))
        .withColumn("digest", F.unhex(F.sha2("body", 256)))
    )
    index = staged(records, "dedup-index")
    keys = staged(index.groupBy("hash").agg(F.count(F.lit(1)).alias("records")), "dedup-keys")
    buckets, depth = directory(keys, bucket_entries)
    owned = keys.withColumn("cell", prefix(depth)).join(buckets, "cell")
    owners = max(1, min(1 << depth, 100_000))
    repeated = staged(
        owned.filter("records > 1").repartitionByRange(owners, "bucket", "hash").select("hash", "bucket"),
        "dedup-owners",
    )
    chains = (
        index.join(repeated, "hash")
        .groupBy("body")
        .agg(
            F.first("hash").alias("hash"),
            F.first("digest").alias("digest"),
            F.min(F.struct("key", "row")).alias("head"),
            F.count(F.lit(1)).alias("copies"),
        )
        .filter("copies > 1")
        .drop("body")
    )
    rows = index.select("key", "row", "hash", "digest").join(chains, ["hash", "digest"], "left")
    return rows.select(
        F.col("key").alias(key),
        F.when(F.col("copies").isNull(), F.col("key")).otherwise(F.col("head.key")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("head.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
