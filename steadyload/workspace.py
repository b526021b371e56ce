"""Where jobs keep their tables, staging folders and stream checkpoints.

Every folder a job writes lives under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster must be shared storage that
every executor can reach. Jobs never write to a machine-local temporary
folder on a cluster; on a ``local[...]`` master with no checkpoint directory
configured, one is created and registered with the session.

Each run takes fresh, uniquely named folders and tables, so a re-run never
collides with the files of an earlier one. A folder handed out here can be
removed again by the same run, and no other folder can.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_AREA = "steadyload"
_made: set[str] = set()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder this session keeps job files under."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="steadyload-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at storage every executor can reach"
    )


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the scratch root; Spark creates it on first write."""
    return _handed_out(f"{scratch_root(spark)}/{_AREA}/{purpose}-{uuid.uuid4().hex[:12]}")


def sibling_folder(path: str) -> str:
    """A fresh folder path beside ``path``, on the same storage."""
    return _handed_out(f"{path.rstrip('/')}-{uuid.uuid4().hex[:12]}")


def _handed_out(path: str) -> str:
    _made.add(_plain(path))
    return path


def _plain(path: str) -> str:
    """Local paths come back from Spark with a scheme and were given without one."""
    return path.removeprefix("file://").removeprefix("file:").rstrip("/")


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this run made; any other is left alone. True if it is gone."""
    if _plain(path) not in _made:
        return False
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
    _made.discard(_plain(path))
    return True


def new_table_name(purpose: str) -> str:
    """A unique, valid table name for one run of a job."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def sql_string(value: str) -> str:
    """Quote a value as a Spark SQL string literal (for LOCATION clauses)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
