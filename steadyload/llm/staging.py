"""Intermediate tables as Parquet files in the folder all executors share.

A written table ends a plan's lineage: a lost executor costs a reread, not a
recomputation. It also tells Spark the table's true size before the next join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steadyload.workspace import new_folder, remove_folder


#: Rows and bytes that a Python worker gets at a time; Spark's usual 10,000 rows or 64 MB can be too many.
BATCH_ROWS, BATCH_BYTES = 1_000, 8 << 20
#: While a table is written: small batches for Python, and no shuffle files left once it is complete.
_WRITE_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
#: Folders staged by the work that :func:`settled` is waiting for.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to shared storage and read back."""
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    before = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    for name, value in _WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def settled(work: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The result of ``work``, staged; the tables it staged on the way are removed."""
    passing: list[str] = []
    token = _passing.set(passing)
    try:
        result = work()
    finally:
        _passing.reset(token)
    result = staged(result, purpose)
    for path in passing:
        remove_folder(result.sparkSession, path)
    return result


@F.arrow_udf(T.BinaryType())
def compressed(texts):
    """Texts as small as they can cheaply be, to join them with something that has to meet them."""
    codec = pa.Codec("zstd", 1)
    data = (text.as_buffer() if text.is_valid else b"" for text in texts)
    return pa.array([len(part).to_bytes(8, "little") + codec.compress(part, asbytes=True) for part in data], pa.binary())


def restored(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of :func:`compressed` texts."""
    codec = pa.Codec("zstd")
    for part in column.to_pylist():
        yield codec.decompress(part[8:], int.from_bytes(part[:8], "little"), asbytes=True)
