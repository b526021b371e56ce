"""Namespace and table setup: create once, drop safely, create from a batch.

Tables are Parquet tables in the session catalog. A table given a
``location`` is external: its files outlive ``DROP TABLE`` and a table
created over existing files shows their rows (partitions are registered
from the folder layout).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from steadyload.workspace import sql_string


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create namespace ``name`` unless it exists."""
    sql = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)"
    if location:
        sql += f" LOCATION {sql_string(location)}"
    spark.sql(sql, args={"name": name})


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> bool:
    """Create an empty typed Parquet table unless ``name`` exists.

    An existing table and its rows are left alone. Returns True when the
    table was created. Partition columns move to the end of the table, as
    Spark stores them.
    """
    if spark.catalog.tableExists(name):
        return False
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(_quoted(c) for c in partition_by) + ")"
    if location:
        sql += f" LOCATION {sql_string(location)}"
    spark.sql(sql, args={"name": name})
    if partition_by and location:
        register_partitions(spark, name)
    return True


def register_partitions(spark: SparkSession, name: str) -> None:
    """Make partition folders already under a table's location visible.

    A location with no files yet has nothing to register.
    """
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as error:
        if "FileNotFoundException" not in str(error):
            raise


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop ``name`` if it exists; no error when it is already gone."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def create_if_absent(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> bool:
    """Create table ``name`` holding ``df``'s rows, or write nothing if it exists.

    ``mode("ignore")`` makes the existence test and the create one step on
    the catalog, so two racing first runs cannot both write. Returns True
    when this call created the table.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return False
    writer = df.write.format("parquet").mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return True


def table_partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Partition columns of a catalog table, in order."""
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
