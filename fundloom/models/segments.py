"""Segment investors by order frequency, order size and transaction type mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    zeroifnull,
)

from fundloom.functions import exact
from fundloom.functions.funds import is_redemption, is_sip
from fundloom.models.outcome import ModelResult
from fundloom.runtime import materialize

_EPSILON = 1e-12


def segment_investors(
    orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> ModelResult:
    """Cluster investors with k-means on four standardised features, and report each segment's size and centroid."""
    investors = materialize(
        orders.groupBy("investor_id").agg(
            count("*").alias("order_count"),
            (exact.total("amount") / count("*")).alias("mean_amount"),
            avg(is_sip().cast("int")).alias("sip_share"),
            avg(is_redemption().cast("int")).alias("redemption_share"),
        )
    )
    features = {
        "frequency": log("order_count"),
        "size": log("mean_amount"),
        "recurring": col("sip_share"),
        "redeeming": col("redemption_share"),
    }
    scaled_features = _standardise_features(investors, features)
    features_df = investors.withColumn(
        "features", array_to_vector(array(*scaled_features.values()))
    )
    if investors.isEmpty():
        assignments = investors.withColumn("segment", lit(0))
    else:
        # Unlike the default solver, the row solver handles having fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=100,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        )
        assignments = kmeans.fit(features_df).transform(features_df).drop("features")
    centroid_cols = (
        avg(feature).alias(name) for name, feature in scaled_features.items()
    )
    return ModelResult(
        assignments,
        assignments.groupBy("segment").agg(
            count("*").alias("investors"), *centroid_cols
        ),
    )


def _standardise_features(
    df: DataFrame, features: dict[str, Column]
) -> dict[str, Column]:
    """Scale each feature to zero mean and unit variance over `df`. Constant features become 0."""
    moments = df.agg(
        *(
            struct(avg(feature), zeroifnull(stddev_pop(feature)))
            for feature in features.values()
        )
    )
    return {
        name: (features[name] - mean) / stddev if stddev > _EPSILON else lit(0.0)
        for name, (mean, stddev) in zip(features, moments.first())
    }
