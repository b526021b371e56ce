"""The write modes, from rerun-unsafe append to partition overwrites.

=========================  =====================================  ===========
function                   leaves                                 rerun-safe
=========================  =====================================  ===========
``append``                 table plus batch                       no
``insert_by_position``     table plus batch, columns by position  no
``replace_table``          batch only; other partitions removed   yes
``replace_partitions``     batch's partitions replaced, others    yes
                           kept; an empty batch changes nothing
``replace_partition``      one named partition replaced; an       yes
                           empty batch empties it
=========================  =====================================  ===========

Every overwrite goes through ``insertInto(overwrite=True)`` with the
session's ``partitionOverwriteMode`` set for that one write and restored
afterwards: ``saveAsTable`` in overwrite mode would drop partitions the
batch lacks even in dynamic mode, and a writer option is ignored by
``insertInto``. Columns are matched to the table by name first, so a batch
with reordered columns of one type cannot be written into the wrong ones.

A dynamic overwrite writes into a staging folder and swaps partitions only
after every task succeeded, so a failing batch leaves the table intact. A
static overwrite deletes first. ``replace_table`` therefore writes an
unpartitioned table's new rows to a folder of their own and then points the
table at it: readers find the old rows or the new ones, never a part.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.operators.tables import table_partition_columns
from steadyload.workspace import new_folder, remove_folder, sibling_folder, sql_string

_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


class BatchShapeError(ValueError):
    """A batch does not have exactly the target table's columns."""


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Set the session's partition overwrite mode for one write."""
    previous = spark.conf.get(_MODE_KEY)
    spark.conf.set(_MODE_KEY, mode)
    try:
        yield
    finally:
        spark.conf.set(_MODE_KEY, previous)


def aligned(df: DataFrame, table: str) -> DataFrame:
    """``df``'s columns in ``table``'s order; missing or extra columns are an error."""
    target = df.sparkSession.table(table).columns
    have = set(df.columns)
    missing = [c for c in target if c not in have]
    extra = [c for c in df.columns if c not in set(target)]
    if missing or extra:
        raise BatchShapeError(f"batch for {table}: missing {missing}, extra {extra}")
    return df.select(*target)


def _guard_partition_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the write on an empty-string partition value.

    Such a value would be stored as NULL. The check runs inside the write
    job, so a dynamic overwrite aborts before it swaps any partition.
    """
    checked = []
    for c in df.columns:
        if c in columns and dict(df.dtypes)[c] == "string":
            checked.append(
                F.when(
                    F.col(c) == "",
                    F.raise_error(F.lit(f"empty string in partition column {c}")),
                )
                .otherwise(F.col(c))
                .alias(c)
            )
        else:
            checked.append(F.col(c))
    return df.select(*checked)


def _balanced(df: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Group rows of one partition into few tasks without making a hot one.

    The rebalance hint shuffles on the partition columns, and adaptive
    execution splits a partition value that holds too many rows across
    several tasks instead of writing it from one.
    """
    if not partition_columns:
        return df
    return df.hint("rebalance", *partition_columns)


def append(df: DataFrame, table: str) -> None:
    """Add ``df``'s rows to ``table``, columns bound by name. Not rerun-safe."""
    spark = df.sparkSession
    parts = table_partition_columns(spark, table)
    batch = _guard_partition_values(aligned(df, table), parts)
    _balanced(batch, parts).write.insertInto(table)


def insert_by_position(df: DataFrame, table: str) -> None:
    """Add ``df``'s rows to ``table`` binding columns by position, as SQL
    ``INSERT INTO t SELECT ...`` does. Not rerun-safe."""
    target = df.sparkSession.table(table).schema
    if len(df.columns) != len(target.fields):
        raise BatchShapeError(
            f"batch for {table} has {len(df.columns)} columns, table has {len(target.fields)}"
        )
    parts = table_partition_columns(df.sparkSession, table)
    batch = df.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)]
    )
    batch = _guard_partition_values(batch, parts)
    _balanced(batch, parts).write.insertInto(table)


def stage(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    The copy is fixed: recomputing it can not change rows, its lineage is
    cut, and a failure while computing ``df`` has touched nothing else.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A :func:`stage` whose copies are removed at the end.

    When the work inside fails, they stay for a look at what went wrong.
    """
    paths: list[str] = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        paths.append(new_folder(spark, purpose))
        df.write.mode("errorifexists").parquet(paths[-1])
        return spark.read.parquet(paths[-1])

    yield keep
    for path in paths:
        remove_folder(spark, path)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder a catalog table reads."""
    details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table})
    return details.filter("col_name = 'Location'").first()["data_type"].removeprefix("file:")


def write_copy(df: DataFrame, table: str) -> str:
    """Write ``df`` beside the files of an unpartitioned ``table``; returns the new folder.

    What a failed write leaves behind is removed.
    """
    path = sibling_folder(table_location(df.sparkSession, table))
    try:
        aligned(df, table).write.mode("errorifexists").parquet(path)
    except Exception:
        remove_folder(df.sparkSession, path)
        raise
    return path


def switch_table(spark: SparkSession, table: str, path: str) -> str:
    """Point an unpartitioned ``table`` at other files, in one step of the catalog; returns the old folder."""
    old = table_location(spark, table)
    spark.sql(f"ALTER TABLE IDENTIFIER(:t) SET LOCATION {sql_string(path)}", args={"t": table})
    spark.catalog.refreshTable(table)
    return old


def replace_table(df: DataFrame, table: str) -> None:
    """Make ``table`` hold exactly ``df``'s rows (static overwrite).

    Partitions absent from ``df`` are emptied, but only once its own are
    written: if that write fails, a partitioned table keeps its old rows. An
    unpartitioned table is switched to new files once they are complete. Its
    old files are removed if this run made them; files of earlier runs stay,
    as others may still read them.
    """
    spark = df.sparkSession
    parts = table_partition_columns(spark, table)
    if not parts:
        remove_folder(spark, switch_table(spark, table, write_copy(df, table)))
        return
    before = _partition_files(spark, table, parts)
    replace_partitions(df, table)
    after = _partition_files(spark, table, parts)
    for values, file in before.items():
        if after.get(values) == file:
            empty_partition(spark, table, dict(zip(parts, values)))


def _partition_files(spark: SparkSession, table: str, parts: list[str]) -> dict[tuple, str]:
    """One file of each partition that has rows. An overwrite gives a partition files with other names."""
    files = spark.table(table).select(*parts, F.col("_metadata.file_path").alias("__file"))
    return {tuple(r)[:-1]: r["__file"] for r in files.groupBy(*parts).agg(F.min("__file").alias("__file")).collect()}


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace whole every partition that ``df`` has rows for; keep the others.

    Rerunning with the same batch leaves the same table. An empty batch
    changes nothing. On an unpartitioned table this replaces the table.
    """
    spark = df.sparkSession
    parts = table_partition_columns(spark, table)
    batch = _guard_partition_values(aligned(df, table), parts)
    with overwrite_mode(spark, "dynamic"):
        _balanced(batch, parts).write.insertInto(table, overwrite=True)


def empty_partition(spark: SparkSession, table: str, spec: Mapping[str, object]) -> None:
    """Remove every row of the partition ``spec`` names with a value per partition column.

    An overwrite of that one partition with an empty relation of the table's
    other columns (not a read of the table itself, which Spark forbids for a
    static partition overwrite).
    """
    fields = [f for f in spark.table(table).schema.fields if f.name not in spec]
    empty = spark.createDataFrame([], T.StructType(fields))
    view = f"empty_{uuid.uuid4().hex[:12]}"
    empty.createOrReplaceTempView(view)
    values = {f"v{i}": value for i, value in enumerate(spec.values())}
    named = ", ".join(f"`{column}` = :v{i}" for i, column in enumerate(spec))
    try:
        spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:t) PARTITION ({named}) SELECT * FROM IDENTIFIER(:src)",
            args={"t": table, "src": view} | values,
        )
    finally:
        spark.catalog.dropTempView(view)


def replace_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Replace partition ``column = value`` with ``df``'s rows.

    ``df`` omits the partition column; every row is stamped with ``value``.
    When ``df`` is empty the partition is emptied. Columns bind by name.
    """
    if value is None or value == "":
        raise ValueError("a named partition needs a non-empty value")
    batch = aligned(df.withColumn(column, F.lit(value)), table)
    if batch.isEmpty():
        empty_partition(df.sparkSession, table, {column: value})
        return
    replace_partitions(batch, table)
