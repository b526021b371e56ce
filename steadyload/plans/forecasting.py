"""Learned expectations from the run log: failure risk and daily volume."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steadyload.functions.columns import blank
from steadyload.plans.common import feed, read_table

FEATURES = ["trigger_vec", "attempt", "first_attempt", "hour", "weekday", "lag_days", "feed_rate"]


def run_features(run_rows: DataFrame) -> DataFrame:
    """Features known when a run starts: trigger, attempt number, timing."""
    earlier = Window.partitionBy("feed", "load_date").orderBy("started_at", "run_id")
    return (
        run_rows.withColumn("attempt", (F.row_number().over(earlier) - 1).cast("double"))
        .withColumn("first_attempt", (F.col("attempt") == 0).cast("double"))
        .withColumn("hour", F.hour("started_at").cast("double"))
        .withColumn("weekday", F.dayofweek(F.col("load_date").cast("date")).cast("double"))
        .withColumn("lag_days", F.datediff(F.to_date("started_at"), F.col("load_date").cast("date")).cast("double"))
        .withColumn("label", (~F.coalesce(F.col("outcome") == "SUCCESS", F.lit(False))).cast("double"))
    )


def run_failure_model(spark: SparkSession, data_dir: str, cutoff: str = "2024-04-01") -> DataFrame:
    """Failure probability of each run on or after ``cutoff``, learned from earlier runs.

    A regularised logistic regression over the trigger, the attempt number,
    the start hour, the weekday, how late the run started, and the feed's
    smoothed failure rate in the training period (a target encoding, so the
    model does not grow with the number of feeds). Error text and end time
    are never used: they are not known when a run starts.
    """
    dated = read_table(spark, data_dir, "job_runs").filter(~blank("load_date"))
    rows = run_features(dated)
    train = rows.filter(F.col("load_date") < cutoff)
    test = rows.filter(F.col("load_date") >= cutoff)
    prior = train.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    weight = 10.0
    rates = train.groupBy("feed").agg(
        ((F.sum("label") + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight))).alias("feed_rate")
    )
    def with_rate(df: DataFrame) -> DataFrame:
        return df.join(rates, "feed", "left").withColumn("feed_rate", F.coalesce("feed_rate", F.lit(prior)))

    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="trigger", outputCol="trigger_ix", handleInvalid="keep"),
            OneHotEncoder(inputCol="trigger_ix", outputCol="trigger_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0, maxIter=50),
        ]
    )
    model = pipeline.fit(with_rate(train))
    scored = model.transform(with_rate(test))
    return scored.select("run_id", vector_to_array("probability")[1].alias("p_fail"))


def daily_volume_forecast(spark: SparkSession, data_dir: str, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Expected rows per feed for the ``horizon`` days after its last extract day.

    Each feed's daily counts (zero-filled over its span) are averaged per
    weekday over the last ``weeks`` weeks; the spread of those days gives a
    low and high band for extract checks. One small window per feed.
    """
    log = read_table(spark, data_dir, "job_runs").select("run_id", "feed")
    delivered = feed(spark, data_dir).select("run_id", F.col("load_date").cast("date").alias("day")).join(log, "run_id")
    counts = delivered.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("rows"))
    spans = counts.groupBy("feed").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("feed", "last", F.explode(F.sequence("first", "last")).alias("day"))
    daily = days.join(counts, ["feed", "day"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    recent = daily.filter(F.col("day") > F.date_sub("last", 7 * weeks))
    by_weekday = recent.groupBy("feed", F.dayofweek("day").alias("weekday")).agg(
        F.avg("rows").alias("mean"), F.stddev_samp("rows").alias("sd")
    )
    ahead = spans.select("feed", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("day"))
    forecast = ahead.withColumn("weekday", F.dayofweek("day")).join(by_weekday, ["feed", "weekday"], "left")
    sd = F.coalesce("sd", F.lit(0.0))
    return forecast.select(
        "feed",
        F.date_format("day", "yyyy-MM-dd").alias("load_date"),
        F.round(F.coalesce("mean", F.lit(0.0))).cast("bigint").alias("expected_rows"),
        F.greatest(F.lit(0.0), F.coalesce("mean", F.lit(0.0)) - 2 * sd).alias("low"),
        (F.coalesce("mean", F.lit(0.0)) + 2 * sd).alias("high"),
    )
