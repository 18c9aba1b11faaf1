"""Predict a fund's category from its name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from fundloom.models.outcome import ModelResult
from fundloom.operators.joins import skew_safe_join
from fundloom.runtime import materialize

_HOLDOUT_MODULUS = 5
# Votes are scaled to integers so that their sums do not depend on summation order.
_VOTE_SCALE = 1_000_000


def classify_funds(funds: DataFrame) -> ModelResult:
    """Predict a category for every named fund, and report the accuracy on held-out funds.

    Each word in a name votes for its most frequent category in the training set, weighted by the
    strength of that association. The model is a DataFrame with one row per word, so it scales out
    with the vocabulary. `confidence` is the predicted category's share of the votes.
    """
    split = (
        when(isnull("scheme_category"), "unlabelled")
        .when(col("amfi_code") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    fund_cols = ["amfi_code", "split_name", "scheme_category"]
    named_funds = funds.dropna(subset=["scheme_name"]).withColumn("split_name", split)
    # Add an empty token to every name so that out-of-vocabulary names fall back to the majority category.
    words = array_union(F.split(lower("scheme_name"), r"(?U)\W+"), array(lit("")))
    fund_words = materialize(
        named_funds.select(*fund_cols, words.alias("words"))
    ).select(*fund_cols, explode("words").alias("word"))

    vote_totals = (
        skew_safe_join(
            fund_words,
            _word_votes(fund_words.filter(col("split_name") == "train")),
            ["word"],
        )
        .groupBy(*fund_cols, "candidate")
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = materialize(
        vote_totals.groupBy(*fund_cols).agg(
            F.max(struct("votes", "candidate"))["candidate"].alias(
                "predicted_category"
            ),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
    )
    is_correct = col("predicted_category").eqNullSafe(col("scheme_category"))
    report = predictions.filter(col("split_name") == "test").agg(
        count("*").alias("test_funds"), avg(is_correct.cast("int")).alias("accuracy")
    )
    return ModelResult(predictions, report)


def _word_votes(train_df: DataFrame) -> DataFrame:
    top_categories = (
        train_df.groupBy("word", "scheme_category")
        .count()
        .groupBy("word")
        .agg(
            F.max(struct("count", "scheme_category")).alias("top"),
            F.sum("count").alias("seen"),
        )
    )
    # Smooth with a pseudocount of one in the denominator to avoid overconfidence on rare words.
    confidence = col("top.count") / (col("seen") + 1)
    vote = ceil(confidence**3 * _VOTE_SCALE)
    return top_categories.select(
        "word", col("top.scheme_category").alias("candidate"), vote.alias("vote")
    )
