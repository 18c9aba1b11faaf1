"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) on text features.

Each class is a Gaussian. Fitting needs only its sums and sums of products, which tasks aggregate over
all labelled rows, so there is no sampling or iteration. Scoring is a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from fundloom.llm import arrays, text_statistics
from fundloom.llm.frames import Columns, stored, with_text_columns
from fundloom.operators.joins import maybe_having_key

_NUM_FEATURES = len(text_statistics.FEATURE_NAMES)
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density weighted by its prior. The covariance is factorised once, at construction."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Precompute the inverse Cholesky factor, which reduces the Mahalanobis distance to a Euclidean norm."""
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density of each row, up to a constant shared by all classes."""
        whitened = np.einsum("ni,ji->nj", features - self.mean, self.inverse_factor)
        return self.log_scale - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """The densities of poor (label 0) and good (label 1) texts."""

    poor: Gaussian
    good: Gaussian

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column: the probability, from 0 to 1, that the row's full text is good. Only the text is used.

        Null text is scored as empty, and identical texts get the same score. Every row is scored, including
        long texts and duplicates. Other columns pass through, but an existing `score` is overwritten.
        """
        return with_text_columns(documents, self._scores, "score double")

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged."""
        scored = self.score(documents.select(struct("*").alias("row"), "text"))
        return scored.filter(col("score") >= threshold).select("row.*")

    def _scores(self, texts: pa.Array) -> Columns:
        features = text_statistics.compute_features(texts)
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return {"score": np.exp(-np.logaddexp(0, -log_odds))}


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, pooling: float = 0.5, ridge: float = 0.03
) -> QualityModel:
    """Fit the model on every document labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Each class's covariance is shrunk by `pooling` towards the mean of both, and then by `ridge`
    towards the diagonal of the overall variances. Other labels and null ids are ignored; duplicate
    labels count once, and a document with both labels counts in both classes. A class without examples
    falls back to the other's density, so scores equal the smoothed prior: 0.5 if there are no labels.
    """
    labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    labels = labels.withColumn("doc_id", col("doc_id").cast("bigint"))
    texts = maybe_having_key(
        documents.select(col("doc_id").cast("bigint"), "text"), labels, ["doc_id"]
    )
    features = with_text_columns(
        texts, _compute_statistics, "statistics array<double>"
    ).drop("text")
    # Materialise here: two Python UDFs in one stage would permanently double every executor's worker pool.
    examples = stored(features.join(labels, "doc_id"), "quality-examples")
    partial_moments = examples.mapInArrow(
        _accumulate_moments, "quality int, cell int, total double"
    )
    moments = np.zeros((2, (_NUM_FEATURES + 1) ** 2))
    for label, flat_index, total in (
        partial_moments.groupBy("quality", "cell").sum("total").collect()
    ):
        moments[label, flat_index] = total
    return model_from_moments(
        moments.reshape(2, _NUM_FEATURES + 1, _NUM_FEATURES + 1), pooling, ridge
    )


def model_from_moments(
    moments: np.ndarray, pooling: float, ridge: float
) -> QualityModel:
    """Build the model from each class's summed outer products of (1, features...)."""
    priors = (moments[:, 0, 0] + 1) / (moments[:, 0, 0].sum() + 2)
    total_moments = moments.sum(axis=0)
    means, covariances = zip(
        *(
            _mean_and_covariance(
                class_moments if class_moments[0, 0] else total_moments
            )
            for class_moments in moments
        )
    )
    pooled_cov = np.mean(covariances, axis=0)
    ridge_term = np.diag(
        ridge * _mean_and_covariance(total_moments)[1].diagonal() + _MIN_VARIANCE
    )
    shrunk_covs = [
        (1 - ridge) * ((1 - pooling) * cov + pooling * pooled_cov) + ridge_term
        for cov in covariances
    ]
    return QualityModel(*map(Gaussian.of, means, shrunk_covs, priors))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _compute_statistics(texts: pa.Array) -> Columns:
    return {"statistics": arrays.lists(text_statistics.compute_features(texts))}


def _accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, (_NUM_FEATURES + 1) ** 2))
    for batch in batches:
        design_matrix = np.insert(arrays.to_matrix(batch["statistics"]), 0, 1, axis=1)
        for label, total in enumerate(totals):
            class_rows = design_matrix[batch["quality"].to_numpy() == label]
            total += (class_rows.T @ class_rows).ravel()
    label, flat_index = np.array(np.nonzero(totals), np.int32)
    yield pa.record_batch(
        {"quality": label, "cell": flat_index, "total": totals[label, flat_index]}
    )
