"""Quality scores by positive-unlabelled learning.

Only trusted good documents and unlabelled web text are used. With ``p`` the
share of good documents among the unlabelled, the risk of calling a good text
bad is known from the positives, and that of calling a bad text good is what
the unlabelled text costs as bad, less ``p`` times what positives cost as bad.
That difference can't be below zero; when a step takes it there, the step is
turned around (the non-negative estimator of Kiryo et al., 2017).

The weights are learned on a bounded sample. The intervals of the features, the
share of good documents and the cut-off come from all documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steadyload.llm.features import QUALITY_FEATURES, per_text_column, quality_features
from steadyload.llm.samples import labelled_texts, smallest_hashes_only
from steadyload.llm.staging import staged

#: Trusted and unlabelled documents that the weights are learned on, at most this many of each.
TRAINING_LIMIT = 15_000
#: Intervals a feature's range is cut into, by its quantiles in the unlabelled text.
INTERVALS = 12


class QualityModel(NamedTuple):
    """Weights per feature interval; a text's logit is the sum of those it falls in."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        cells = intervals(features, self.edges)
        return self.weights[np.arange(features.shape[1]), cells].sum(axis=1) + self.bias


def intervals(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    cells = [np.searchsorted(edges[j], features[:, j], "left") for j in range(features.shape[1])]
    return np.stack(cells, axis=1) if cells else np.zeros((len(features), 0), int)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def one_hot(cells: np.ndarray, width: int) -> np.ndarray:
    rows = np.zeros((len(cells), cells.shape[1] * width + 1), np.float32)
    rows[np.arange(len(cells))[:, None], cells + np.arange(cells.shape[1]) * width] = 1
    rows[:, -1] = 1
    return rows


def descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 250) -> np.ndarray:
    """Weights by Adam on the logistic loss; without a prior, positives against unlabelled."""
    weights, first, second = (np.zeros(positive.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        at_positive, at_unlabelled = sigmoid(positive @ weights), sigmoid(unlabelled @ weights)
        good = positive.T @ (at_positive - 1) / len(positive)
        good_as_bad = positive.T @ at_positive / len(positive)
        all_as_bad = unlabelled.T @ at_unlabelled / len(unlabelled)
        if prior is None:
            gradient = good + all_as_bad
        else:
            cost = lambda share: -np.log(np.maximum(1 - share, 1e-12)).mean()
            bad_risk = cost(at_unlabelled) - prior * cost(at_positive)
            bad = all_as_bad - prior * good_as_bad
            gradient = prior * good + bad if bad_risk >= 0 else -bad
        gradient = gradient + 1e-4 * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        weights = weights - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def fit(positive: np.ndarray, unlabelled: np.ndarray, edges: np.ndarray, prior: float | None) -> QualityModel:
    """A model from two feature matrices; ``positive`` holds trusted texts only."""
    width = edges.shape[1] + 1
    weights = descend(one_hot(intervals(positive, edges), width), one_hot(intervals(unlabelled, edges), width), prior)
    return QualityModel(edges, weights[:-1].reshape(-1, width), float(weights[-1]))


def logit(model: QualityModel) -> Column:
    """The model's logit for a column of ``features``."""

    @F.arrow_udf("double")
    def apply(features):
        matrix = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(QUALITY_FEATURES))
        return pa.array(model.logits(matrix).astype(np.float64))

    return apply("features")


def feature_edges(corpus: DataFrame) -> np.ndarray:
    """Where each feature's range is cut: its quantiles over all documents."""
    shares = [0.02, *np.linspace(0, 1, INTERVALS + 1)[1:-1].tolist(), 0.98]
    return np.array(corpus.agg(*(F.percentile_approx(F.col("features")[j], shares) for j in range(len(QUALITY_FEATURES)))).first())


def class_prior(corpus: DataFrame, positive: list[np.ndarray], unlabelled: list[np.ndarray], edges: np.ndarray) -> float:
    """Share of good texts among all documents.

    Among texts above any cut of a score, the unlabelled share is at least the
    prior times the positive share; the estimate is the smallest such ratio.
    Each ``half`` of the corpus is judged by a score learned on the other half.
    """
    if not all(map(len, positive + unlabelled)):
        return 0.5
    ratios = []
    for learned, judged in ((0, 1), (1, 0)):
        model = fit(positive[learned], unlabelled[learned], edges, None)
        good = model.logits(positive[judged]).astype(np.float64)
        cuts = np.quantile(good, np.linspace(0, 0.6, 31)).tolist()
        above = corpus.filter(F.col("half") == judged).select(logit(model).alias("logit"))
        web = above.agg(*(F.avg((F.col("logit") >= cut).cast("double")) for cut in cuts)).first()
        ratios.append([share / (good >= cut).mean() for share, cut in zip(web, cuts)])
    return float(np.clip(np.mean(ratios, axis=0).min(), 0.05, 0.98))


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    learn: Column,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    limit: int = TRAINING_LIMIT,
) -> DataFrame:
    """``documents`` plus ``score``, the probability that the text is of good quality.

    ``learn`` is a condition on ``key`` that says which labels may be used; of
    those, only label 1 is. ``limit`` bounds the texts of either kind that the
    weights are learned on. The bias is set so that the share of all documents
    with a score of 0.5 or more is the estimated share of good ones. Null texts
    are scored as empty ones. Without any trusted text or any document, every
    score is 0.5.
    """
    half = F.pmod(F.xxhash64(F.lit("half"), key), F.lit(2)).cast("int").alias("half")
    matrix = per_text_column(text, quality_features, "array<double>").alias("features")
    corpus = staged(documents.select(F.col(key).alias("key"), half, matrix), "quality-features")
    trusted = labels.filter(learn & (F.col(label) == 1)).select(F.col(key).alias("key"), F.col(label).alias("label"))
    trusted = labelled_texts(corpus, trusted, "label", F.lit(True), limit, "key", F.struct("half", "features")).select("text.*")
    web = smallest_hashes_only(corpus, limit, "key").orderBy(F.xxhash64("key"), "key").limit(limit)
    positive, unlabelled = (rows.select("half", "features").collect() for rows in (trusted, web))
    if not positive or not unlabelled:
        return documents.withColumn("score", F.lit(0.5))
    halves = lambda rows: [np.array([row["features"] for row in rows if row["half"] == part]) for part in (0, 1)]
    whole = lambda rows: np.array([row["features"] for row in rows])
    edges = feature_edges(corpus)
    prior = class_prior(corpus, halves(positive), halves(unlabelled), edges)
    model = fit(whole(positive), whole(unlabelled), edges, prior)._replace(bias=0.0)
    cut = corpus.select(logit(model).alias("logit")).agg(F.percentile_approx("logit", 1 - prior)).first()[0]
    model = model._replace(bias=-cut)
    score = per_text_column(text, lambda block: sigmoid(model.logits(quality_features(block))), "double")
    return documents.withColumn("score", score)
