"""Predict which recurring plans will lapse."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    first,
    lag,
    lead,
    lit,
    log,
    log1p,
    rint,
    row_number,
    tanh,
    try_divide,
)

from fundloom.analytics.investors import PLAN_KEY, aggregate_plan_months
from fundloom.functions.dates import month_number
from fundloom.models.outcome import ModelResult
from fundloom.operators.timeseries import ordered_window
from fundloom.runtime import materialize

_PROBABILITY_DECIMALS = 4


def predict_lapses(
    orders: DataFrame, horizon_months: int = 3, half_life_months: float = 12
) -> ModelResult:
    """Score the plans active `horizon_months` before the latest month, and backtest against actual outcomes.

    A logistic regression is trained on all earlier months whose label horizon had ended by the scoring
    month, so no later data leaks into the predictions. Sample weights halve every `half_life_months`.
    The report contains ROC AUC and calibration metrics.
    """
    plan_months = aggregate_plan_months(
        orders, unverified=bool_or(col("kyc_status") != "Verified")
    )
    indexed_months = plan_months.withColumn("at", month_number("month"))
    months_to_next_payment = lead("at").over(ordered_window(PLAN_KEY, "at")) - col("at")
    lapsed = coalesce(months_to_next_payment > horizon_months, lit(True))
    history = materialize(
        indexed_months.select(
            *PLAN_KEY, "at", _feature_vector().alias("features"), lapsed.alias("lapsed")
        )
    )

    scoring_month = (history.agg(F.max("at")).first()[0] or 0) - horizon_months
    train_cutoff = scoring_month - horizon_months
    examples = history.dropna(subset=PLAN_KEY)
    weight = F.pow(0.5, (train_cutoff - col("at")) / half_life_months)
    raw_probability = _fit_logistic_regression(
        examples.filter(col("at") <= train_cutoff).withColumn("weight", weight)
    )
    probability = F.round(raw_probability, _PROBABILITY_DECIMALS).alias(
        "lapse_probability"
    )
    predictions = examples.filter(col("at") == scoring_month).select(
        *PLAN_KEY, "lapsed", probability
    )
    return ModelResult(predictions, _compute_ranking_metrics(predictions))


def _feature_vector() -> Column:
    """Build the features for a plan-month, discretized so that many plans share the same vector."""
    plan_window = ordered_window(PLAN_KEY, "at")
    age = col("at") - first("at").over(plan_window)
    is_new = age == 0
    just_resumed = coalesce(col("at") - lag("at").over(plan_window) > 1, lit(False))
    skipped_share = 1 - row_number().over(plan_window) / (age + 1)
    # Approximates the logarithm for realistic amounts, but stays finite if a monthly total overflows.
    log_instalment = 100 * tanh(log(col("amount") / col("instalments")) / 100)
    return array(
        rint(log1p(age) * 4) / 4,
        rint(skipped_share * 10) / 10,
        rint(log_instalment * 2) / 2,
        *(flag.cast("double") for flag in (is_new, just_resumed, col("unverified"))),
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the model and return the predicted probability as a column expression.

    Identical examples are pre-aggregated into weighted rows to keep training iterations cheap.
    """
    grouped = train_df.groupBy("features", col("lapsed").cast("double").alias("label"))
    weighted_examples = materialize(grouped.agg(F.sum("weight").alias("weight")))
    weight_by_label = dict(weighted_examples.groupBy("label").sum("weight").collect())
    if len(weight_by_label) < 2:
        return lit(
            (weight_by_label.get(1.0, 0) + 1) / (sum(weight_by_label.values()) + 2)
        )
    estimator = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-5)
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector(col("features")))
    )
    terms = (
        col("features")[index] * float(coef)
        for index, coef in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    # Probabilities are rounded, so the unpartitioned window below processes a bounded number of rows.
    histogram = predictions.groupBy("lapse_probability").agg(
        count_if("lapsed").cast("double").alias("lapsed"),
        count_if(~col("lapsed")).cast("double").alias("kept"),
    )
    negatives_below = (
        F.sum("kept").over(Window.orderBy("lapse_probability")) - col("kept") / 2
    )
    plan_count = col("lapsed") + col("kept")
    return histogram.withColumn("outranked", negatives_below).agg(
        F.sum(plan_count).cast("bigint").alias("plans"),
        try_divide(
            F.sum(col("lapsed") * col("outranked")), F.sum("lapsed") * F.sum("kept")
        ).alias("roc_area"),
        (F.sum("lapsed") / F.sum(plan_count)).alias("lapsed_share"),
        (F.sum(plan_count * col("lapse_probability")) / F.sum(plan_count)).alias(
            "mean_probability"
        ),
    )
