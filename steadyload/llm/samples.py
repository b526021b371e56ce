"""Bounded, repeatable samples of documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyload.llm.staging import staged


def fold(key: str, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(0)) % folds


def smallest_hashes_only(rows: DataFrame, count: int, *columns: str) -> DataFrame:
    """Somewhat more than the ``count`` rows with the smallest hashes of ``columns``.

    Whoever wants exactly the smallest then sorts about ``count`` rows, not
    that many of every partition.
    """
    share = 1.5 * (count + 50) / max(rows.count(), 1)
    return rows if share >= 1 else rows.filter(F.xxhash64(*columns) <= int((share - 0.5) * (1 << 64)))


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int, key: str = "doc_id", text: str | Column = "text"
) -> DataFrame:
    """``key``, ``text`` and ``label`` of at most ``limit`` labelled documents for which ``learn`` holds.

    The choice follows a hash of the id, so it is even over the table and the
    same in every run. Rows without a label are left out; of a document
    labelled twice, the larger label counts. The chosen ids are broadcast:
    ``limit`` bounds them.
    """
    usable = labels.filter(learn & F.col(label).isNotNull() & F.col(key).isNotNull())
    chosen = staged(
        smallest_hashes_only(usable, limit, key)
        .groupBy(key)
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64(key), key)
        .limit(limit),
        "training-labels",
    )
    return documents.select(key, (F.col(text) if isinstance(text, str) else text).alias("text")).join(F.broadcast(chosen), key)
