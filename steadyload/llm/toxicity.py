"""Toxicity scores: boosted trees over dense features, calibrated by isotonic regression.

The trees see lexicon densities, how near insults stand to words that address
someone, and the rates of capitals, punctuation and disguised words. One
lexicon is a list of English insults; the other is learned from the labels, so
other languages count too. Raw margins become probabilities through an
isotonic fit on labelled documents the trees have not seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyload.llm.arrays import text_blocks
from steadyload.llm.features import distinct_words, per_text_column, toxicity_features
from steadyload.llm.samples import labelled_texts
from steadyload.llm.staging import staged

#: Labelled documents used for training, at most.
TRAINING_LIMIT = 20_000
#: The sample's parts. Each gets its features from a lexicon learned on the others; the first calibrates.
PARTS = 4
#: A learned word stands in this many toxic texts at least, and is this many times as frequent there as elsewhere.
LEAST_TEXTS, LEAST_RATIO = 3, 12


def lexicons(sample: DataFrame) -> list[np.ndarray]:
    """Word hashes that mark toxic texts: one array learned without each part, then one from all."""

    @F.arrow_udf("array<bigint>")
    def words_of(texts):
        found = [words.view(np.int64) for block in text_blocks(texts) for words in distinct_words(block)]
        edges = np.concatenate([[0], np.cumsum([len(words) for words in found])])
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(found or [np.zeros(0, np.int64)])))

    counts = lambda toxic: [F.count(F.when((F.col("part") == part) & (F.col("label") == toxic), 1)) for part in range(PARTS)]
    words = (
        sample.select("part", "label", F.explode(words_of("text")).alias("word"))
        .groupBy("word")
        .agg(F.array(*counts(1)).alias("toxic"), F.array(*counts(0)).alias("clean"))
        .filter(F.aggregate("toxic", F.lit(0).cast("bigint"), lambda total, n: total + n) >= LEAST_TEXTS)
        .collect()
    )
    texts = sample.agg(F.array(*counts(1)).alias("toxic"), F.array(*counts(0)).alias("clean")).first()
    hashes = np.array([row["word"] for row in words], np.int64).view(np.uint64)
    toxic = np.array([row["toxic"] for row in words]).reshape(-1, PARTS)
    clean = np.array([row["clean"] for row in words]).reshape(-1, PARTS)
    found = []
    for part in range(PARTS + 1):
        used = np.arange(PARTS) != part
        bad, good = toxic[:, used].sum(axis=1), clean[:, used].sum(axis=1)
        ratio = (bad / max(np.array(texts["toxic"])[used].sum(), 1)) / ((good + 0.5) / max(np.array(texts["clean"])[used].sum(), 1))
        found.append(hashes[(bad >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)])
    return found


def dense(text: str, lexicon: np.ndarray) -> Column:
    return per_text_column(text, lambda block: toxicity_features(block, lexicon), "array<double>")


def toxicity_scores(
    documents: DataFrame,
    labels: DataFrame,
    learn: Column,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    limit: int = TRAINING_LIMIT,
) -> DataFrame:
    """``documents`` plus ``score``, the probability that the text is toxic.

    ``learn`` is a condition on ``key`` that says which labels may be used.
    Null texts are scored as empty ones. If the usable labels are all alike or
    missing, every document gets their mean, or 0. A column named ``score`` is
    replaced.
    """
    columns = [c for c in documents.columns if c != "score"]
    part = F.pmod(F.xxhash64(key, F.lit("part")), F.lit(PARTS)).cast("int")
    texts = labelled_texts(documents, labels, label, learn, limit, key, text).select("text", "label", part.alias("part"))
    texts = staged(texts, "toxicity-texts")
    known = texts.filter("part > 0").agg(F.avg("label").alias("mean"), F.countDistinct("label").alias("kinds")).first()
    if known["kinds"] < 2:
        return documents.select(*columns, F.lit(float(known["mean"] or 0)).alias("score"))
    *partial, lexicon = lexicons(texts)
    sample = None
    for number, words in enumerate(partial):
        rows = texts.filter(F.col("part") == number).select("part", "label", dense("text", words).alias("values"))
        sample = rows if sample is None else sample.unionByName(rows)
    sample = staged(sample, "toxicity-sample").withColumn("features", array_to_vector("values"))
    trees = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=7)
    model = trees.fit(sample.filter("part > 0").select("label", "features").coalesce(1))
    margin = lambda column: vector_to_array(column)[1]
    held = sample.filter("part = 0")
    judged = model.transform(held if held.count() else sample)
    curve = IsotonicRegression(featuresCol="margin", predictionCol="calibrated").fit(
        judged.select("label", margin("rawPrediction").alias("margin")).coalesce(1)
    )
    model = model.setFeaturesCol("__features").setPredictionCol("").setRawPredictionCol("__raw").setProbabilityCol("__tree")
    judged = model.transform(documents.withColumn("__features", array_to_vector(dense(text, lexicon))))
    curve = curve.setFeaturesCol("__margin").setPredictionCol("__calibrated")
    # The isotonic curve has flat steps; a hundredth of the trees' own probability orders documents within one.
    score = F.col("__calibrated") * 0.99 + margin("__tree") * 0.01
    return curve.transform(judged.withColumn("__margin", margin("__raw"))).select(*columns, score.alias("score"))
