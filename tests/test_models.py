"""Tests for model quality on held-out data and for leakage of that data into training."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, translate, when, xxhash64

from fundloom.dataset import FundData
from fundloom.models import (
    anomalies,
    categories,
    forecast,
    lapses,
    recommendations,
    segments,
)
from fundloom.runtime import materialize
from tests.building import fund, make_funds_df, order, make_orders_df, sorted_tuples


@pytest.fixture(scope="module")
def orders(spark, sample):
    return materialize(FundData(spark, sample).orders)


@pytest.fixture(scope="module")
def history(orders):
    """Return the orders in pandas, with each order's age in days and months relative to the latest order."""
    orders_pdf = orders.toPandas()
    dates = orders_pdf["transaction_date"].astype("datetime64[s]")
    months = dates.dt.year * 12 + dates.dt.month
    return orders_pdf.assign(
        days_back=(dates.max() - dates).dt.days, back=months.max() - months
    )


def test_category_classifier_learns_only_from_training_names(spark, data_root):
    funds_df = materialize(FundData(spark, f"{data_root}/sf0.1").funds)
    result = categories.classify_funds(funds_df)
    preds = result.answers.toPandas()
    test_preds = preds[preds["split_name"] == "test"]
    accuracy = (
        test_preds["predicted_category"] == test_preds["scheme_category"]
    ).mean()
    assert accuracy > 0.8 and tuple(result.report.first()) == pytest.approx(
        (len(test_preds), accuracy)
    )
    assert preds["confidence"].between(0, 1).all()
    assert set(preds["predicted_category"]) <= set(
        preds[preds["split_name"] == "train"]["scheme_category"]
    )

    masked = when(col("amfi_code") % 5 == 0, "Hidden").otherwise(col("scheme_category"))
    recased = translate("scheme_name", "aeiou", "AEIOU")
    rerun_df = categories.classify_funds(
        funds_df.withColumns({"scheme_category": masked, "scheme_name": recased})
    ).answers
    prediction_cols = "amfi_code", "predicted_category"
    assert sorted_tuples(rerun_df, *prediction_cols) == sorted_tuples(
        result.answers, *prediction_cols
    )


def test_category_classifier_handles_unknown_tokens_and_empty_training_set(spark):
    unlabelled = [fund(3, scheme_name="???"), fund(4, scheme_name=" ")]
    preds_df = categories.classify_funds(
        make_funds_df(spark, [*unlabelled, fund(1, scheme_category="Gold")])
    ).answers
    assert sorted_tuples(preds_df, "predicted_category") == [("Gold",)] * 3
    preds_df = categories.classify_funds(make_funds_df(spark, unlabelled)).answers
    assert (
        sorted_tuples(preds_df, "predicted_category", "confidence")
        == [(None, None)] * 2
    )


def test_lapse_predictions_are_ranked_and_calibrated_without_leakage(orders, history):
    result = lapses.predict_lapses(orders)
    preds = (
        result.answers.toPandas().set_index(["investor_id", "amfi_code"]).sort_index()
    )
    sip_lags = (
        history[history["transaction_type"] == "SIP"]
        .groupby(["investor_id", "amfi_code"])["back"]
        .agg(set)
    )
    assert preds["lapsed"].to_dict() == {
        plan: min(lags) == 3 for plan, lags in sip_lags.items() if 3 in lags
    }

    lapsed, retained = (
        preds[preds["lapsed"] == label]["lapse_probability"].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(lapsed[:, None] - retained).mean() + 1) / 2
    assert roc_auc >= 0.56 and result.report.first()["roc_area"] == pytest.approx(
        roc_auc
    )
    assert abs(preds["lapse_probability"].mean() - preds["lapsed"].mean()) < 0.05

    is_holdout = col("transaction_date") > lit(
        history[history["back"] == 3]["transaction_date"].max()
    )
    masked_type = when(is_holdout, "Redemption").otherwise(col("transaction_type"))
    rerun_df = lapses.predict_lapses(
        orders.withColumn("transaction_type", masked_type)
    ).answers
    assert [row[3] for row in sorted_tuples(rerun_df)] == preds[
        "lapse_probability"
    ].tolist()


def test_forecast_beats_mean_baseline_without_leakage(orders, history):
    result = forecast.forecast_inflows(orders)
    preds = result.answers.toPandas().set_index("amfi_code").sort_index()
    inflows = history[history["transaction_type"] == "SIP"].pivot_table(
        "amount", "amfi_code", "back", "sum", 0
    )
    inflows = inflows[inflows[1] > 0]
    assert preds["actual_amount"].to_dict() == pytest.approx(inflows[0].to_dict())
    assert preds["baseline_amount"].to_dict() == pytest.approx(
        inflows[[1, 2, 3, 4, 5, 6]].mean(axis=1).to_dict()
    )
    errors = [
        (preds[f"{name}_amount"] - preds["actual_amount"]).abs().sum()
        for name in ("forecast", "baseline")
    ]
    assert errors[0] < errors[1] and list(result.report.first())[1:] == pytest.approx(
        errors
    )

    is_holdout = col("transaction_date") >= lit(preds["forecast_month"].iloc[0])
    rerun = forecast.forecast_inflows(
        orders.withColumn("amount", when(is_holdout, 1.0).otherwise(col("amount")))
    )
    assert (
        dict(sorted_tuples(rerun.answers, "amfi_code", "forecast_amount"))
        == preds["forecast_amount"].to_dict()
    )


def test_recommendations_exclude_held_funds_and_beat_popularity_baseline(
    orders, history
):
    result = recommendations.recommend_funds(orders)
    recs_by_investor = (
        result.answers.toPandas().sort_values("rank_no").groupby("investor_id")
    )
    recommended = recs_by_investor["amfi_code"].agg(set)
    purchases = history[history["transaction_type"] != "Redemption"]
    train = purchases[purchases["days_back"] >= 90]
    holdout = purchases[purchases["days_back"] < 90]
    held = train.groupby("investor_id")["amfi_code"].agg(set)
    buyer_counts = train.groupby("amfi_code")["investor_id"].nunique()
    popular = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    assert (
        list(recommended.index) == list(held.index)
        and recs_by_investor["score"].is_monotonic_decreasing.all()
    )
    assert all(
        len(recommended[investor] & set(popular) - held[investor]) == 5
        for investor in held.index
    )

    new_funds = {
        investor: set(rows["amfi_code"]) - held[investor]
        for investor, rows in holdout.groupby("investor_id")
        if investor in held
    }
    test_investors = [
        investor for investor in new_funds if new_funds[investor] & set(popular)
    ]
    hits = sum(
        bool(new_funds[investor] & recommended[investor]) for investor in test_investors
    )
    baseline_hits = sum(
        bool(
            new_funds[investor]
            & set([code for code in popular if code not in held[investor]][:5])
        )
        for investor in test_investors
    )
    assert hits >= 2 * baseline_hits and tuple(result.report.first()) == (
        len(test_investors),
        hits,
        baseline_hits,
    )


def test_recommends_remaining_funds_when_investor_holds_almost_all(spark):
    rows = [order(f"p{code}", investor="pool", code=code) for code in range(200)]
    rows += [
        order("a", code=200),
        order("b", code=201),
        order("latest", when=91, kind="SELL"),
    ]
    recs_df = recommendations.recommend_funds(make_orders_df(spark, rows)).answers
    expected = [("ann", code) for code in range(5)] + [("pool", 200), ("pool", 201)]
    assert sorted_tuples(recs_df, "investor_id", "amfi_code") == expected


def test_recommendations_ignore_purchases_after_cutoff(orders, history):
    is_holdout = col("transaction_date") > lit(
        history[history["days_back"] >= 90]["transaction_date"].max()
    )
    perturbed_df = orders.withColumn(
        "amfi_code", when(is_holdout, col("amfi_code") + 1).otherwise(col("amfi_code"))
    )
    expected, actual = (
        sorted_tuples(recommendations.recommend_funds(df).answers)
        for df in (orders, perturbed_df)
    )
    assert expected == actual


def test_recommendations_use_all_consecutive_purchases_in_large_basket(spark):
    rows = [
        order(f"p{code}", when=code, investor="pool", code=code) for code in range(300)
    ]
    rows += [order("a", code=250), order("latest", when=400, kind="SELL")]
    recs_df = recommendations.recommend_funds(
        make_orders_df(spark, rows)
    ).answers.where("investor_id = 'ann'")
    assert sorted_tuples(recs_df, "rank_no", "amfi_code") == list(
        enumerate([249, 251, 0, 1, 2], 1)
    )


def test_model_training_includes_old_history(spark):
    old = [
        order(
            f"o{month}", f"2019-0{month}-05", 10 * 20**month, "SIP", f"old {month}", 2
        )
        for month in (1, 2)
    ]
    recent = [
        order(f"r{month}", f"2024-0{month}-05", 100, "SIP") for month in range(1, 9)
    ]
    full_df = make_orders_df(spark, old + recent)
    recent_df = make_orders_df(spark, recent)
    results = [
        forecast.forecast_inflows(df, half_life_months=60)
        for df in (full_df, recent_df)
    ]
    assert [result.answers.first().forecast_amount for result in results] == [0, 100]
    assert (
        lapses.predict_lapses(full_df).answers.first()[-1]
        != lapses.predict_lapses(recent_df).answers.first()[-1]
    )


def test_segments_are_compact_and_converged(orders):
    result = segments.segment_investors(orders)
    assignments = result.answers.toPandas()
    features = np.column_stack(
        [
            np.log(assignments[["order_count", "mean_amount"]]),
            assignments[["sip_share", "redemption_share"]],
        ]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = assignments["segment"].to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert distances[np.arange(len(points)), labels].sum() <= (points**2).sum() / 2
    assert np.array(sorted_tuples(result.report))[:, 2:] == pytest.approx(centroids)


@pytest.mark.parametrize("investors", [[], ["ann", "bob"]])
def test_models_handle_insufficient_training_data(spark, investors):
    rows = [
        order(f"{investor} {day_no}", day_no, kind="SIP", investor=investor)
        for investor in investors
        for day_no in (1, 61, 92)
    ]
    orders = make_orders_df(spark, rows)
    assert len(
        set(sorted_tuples(segments.segment_investors(orders).answers, "segment"))
    ) == min(len(investors), 1)
    lapses_df = lapses.predict_lapses(orders).answers
    assert sorted_tuples(lapses_df, "lapsed", "lapse_probability") == [
        (False, 0.5)
    ] * len(investors)
    forecasts_df = forecast.forecast_inflows(orders).answers.where(
        "forecast_amount >= 0"
    )
    assert sorted_tuples(forecasts_df, "amfi_code", "actual_amount") == (
        [(1, 200.0)] if investors else []
    )


def test_injected_outliers_rank_at_top_of_anomaly_queue(spark, sample, orders):
    is_injected = xxhash64("transaction_id") % 1000 == 0
    perturbed_df = orders.withColumn(
        "amount", col("amount") * when(is_injected, 200).otherwise(1)
    )
    scored_df = anomalies.score_orders(
        perturbed_df, FundData(spark, sample).funds, queue_length=150
    )
    scored_pdf = scored_df.withColumn("planted", is_injected).toPandas()
    assert len(scored_pdf) == orders.count() and np.isfinite(scored_pdf["score"]).all()
    assert scored_pdf[scored_pdf["planted"]]["queue_position"].notna().mean() >= 0.85
    queue = scored_pdf.dropna(subset="queue_position").sort_values("queue_position")
    assert queue["score"].tolist() == scored_pdf["score"].nlargest(150).tolist()
