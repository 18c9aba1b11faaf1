"""Models trained on the cleaned tables. Those with an evaluation step also write an evaluation report."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.dataset import FundData
from fundloom.models import (
    anomalies,
    categories,
    forecast,
    lapses,
    recommendations,
    segments,
)
from fundloom.runtime import scratch_folder


def fund_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for every fund with a name, using a classifier trained on other funds' names."""
    result = categories.classify_funds(FundData(spark, folder).funds)
    return result.publish_report(scratch_folder(spark, "category-model"))


def sip_lapse_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted lapse probability and actual outcome for each SIP active three months ago."""
    result = lapses.predict_lapses(FundData(spark, folder).orders)
    return result.publish_report(scratch_folder(spark, "lapse-model"))


def fund_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five funds per investor, holding out the last 90 days from training."""
    result = recommendations.recommend_funds(FundData(spark, folder).orders)
    return result.publish_report(scratch_folder(spark, "recommendation-model"))


def investor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster investors into five segments; return each investor's trading features and segment."""
    result = segments.segment_investors(FundData(spark, folder).orders)
    return result.publish_report(scratch_folder(spark, "segment-model"))


def fund_sip_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fund's forecast and actual SIP inflow for the latest month."""
    result = forecast.forecast_inflows(FundData(spark, folder).orders)
    return result.publish_report(scratch_folder(spark, "inflow-model"))


def unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for every order and flag the most anomalous for review."""
    data = FundData(spark, folder)
    return anomalies.score_orders(data.orders, data.funds)
