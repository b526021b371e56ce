"""The corpus pipeline: from raw documents to shards of a training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that
go on. :func:`run` writes every stage's output before the next one reads it,
so a failure costs one stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyload.llm import jobs
from steadyload.llm.decontamination import find_leaks
from steadyload.llm.mixing import mixed_documents
from steadyload.llm.samples import fold
from steadyload.llm.sharding import with_shards
from steadyload.llm.similarity import similar_groups
from steadyload.llm.staging import settled, staged
from steadyload.llm.toxicity import toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    scored = toxicity_scores(docs.withColumn("__doc", F.struct("*")), jobs.labels(spark, data_dir), fold("doc_id", 5) != 0)
    return scored.filter("score < 0.5").select("__doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are near copies of each other, keep the first one as stored.

    Ids play no part, so they may be missing or repeated. Texts without words
    are nobody's copies.
    """
    rows = numbered(docs)
    return without(rows, lambda: similar_groups(rows, key=ROW).filter(F.col("component_id") < F.col(ROW)))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    rows = numbered(docs)
    return without(rows, lambda: find_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), key=ROW))


#: Names a document's row, as ids can be missing or repeated.
ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row, written down so that it stays the same."""
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def without(rows: DataFrame, search: Callable[[], DataFrame]) -> DataFrame:
    """``rows`` but for those that ``search`` finds; its own tables are gone afterwards."""
    dropped = settled(lambda: search().select(ROW).distinct(), "dropped")
    return rows.join(dropped, ROW, "left_anti").drop(ROW)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out sources until they have their weights in the mix."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return with_shards(docs, "doc_id", [1.0] * jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
