"""Peer comparisons within a fund category. Categories can be heavily skewed: one may cover much of the market."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    max_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    struct,
    when,
)

from fundloom.functions.dates import month_number
from fundloom.operators.joins import skew_safe_join
from fundloom.operators.ranks import median_of_ranked, rank_values
from fundloom.operators.tiles import group_by_tile
from fundloom.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MIN_MONTHS = 12
# Tiles are processed in chunks of this many funds, which keeps each matrix to a few megabytes.
_CHUNK_ROWS = 256


def category_ranks(trailing_returns: DataFrame, funds: DataFrame) -> DataFrame:
    """Return each fund's rank and quartile by one-year return within its category. Ties share a rank."""
    category_key = ["scheme_category"]
    return_col = "one_year_return_percent"
    returns = trailing_returns.select(col("scheme_code").alias("amfi_code"), return_col)
    eligible_funds = materialize(
        skew_safe_join(
            returns, funds.select("amfi_code", *category_key), ["amfi_code"], "inner"
        ).dropna()
    )
    ranked = rank_values(eligible_funds, category_key, return_col)
    medians = median_of_ranked(
        ranked, category_key, return_col, "category_median_percent"
    )
    return skew_safe_join(
        skew_safe_join(eligible_funds, ranked, [*category_key, return_col]),
        medians,
        category_key,
    ).select(
        "amfi_code",
        *category_key,
        return_col,
        col("peers").alias("peer_count"),
        (col("above") + 1).alias("category_rank"),
        expr("int(4 * above DIV peers + 1)").alias("quartile"),
        "category_median_percent",
    )


def category_beta(
    monthly_returns: DataFrame, funds: DataFrame, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Fit a least-squares regression of each fund's monthly returns on its category's median returns."""
    category_month_key = ["scheme_category", "month"]
    returns = monthly_returns.select(
        "amfi_code", "month", col("return_percent").alias("own")
    )
    categories = funds.select("amfi_code", "scheme_category")
    returns = materialize(
        skew_safe_join(returns, categories, ["amfi_code"], "inner").dropna()
    )
    medians = median_of_ranked(
        rank_values(returns, category_month_key, "own"),
        category_month_key,
        "own",
        "market",
    )
    both_vary = (F.min("own") < F.max("own")) & (F.min("market") < F.max("market"))
    regression_funcs = {
        "beta": regr_slope,
        "alpha_percent": regr_intercept,
        "r_squared": regr_r2,
    }
    return (
        skew_safe_join(returns, medians, category_month_key)
        .groupBy("amfi_code", "scheme_category")
        .agg(
            count("*").alias("month_count"),
            *(
                when(both_vary, F.round(func("own", "market"), 6)).alias(name)
                for name, func in regression_funcs.items()
            ),
        )
        .where(col("month_count") >= min_months)
    )


def closest_peers(
    monthly_returns: DataFrame,
    funds: DataFrame,
    min_months: int = MIN_MONTHS,
    block_size: int = 4096,
) -> DataFrame:
    """Find each fund's most correlated peer in the same category from a different fund house.

    Each pair is compared over its own overlapping months, so an index cannot prune pairs. Instead, each
    category is split into tiles and correlations are computed by matrix multiplication. Pairs are never
    materialized as rows: a tile returns only each fund's best match and its candidate count.
    """
    series = (
        monthly_returns.dropna(subset=["return_percent"])
        .groupBy("amfi_code")
        .agg(
            collect_list(
                struct(month_number("month").alias("month"), "return_percent")
            ).alias("series")
        )
        .where(size("series") >= min_months)
        .select(
            "amfi_code",
            col("series.month").alias("months"),
            col("series.return_percent").alias("returns"),
        )
    )
    fund_attributes = funds.select(
        "amfi_code", "scheme_category", "fund_house"
    ).dropna()
    eligible_funds = materialize(
        skew_safe_join(series, fund_attributes, ["amfi_code"], "inner")
    )
    with_category_size = skew_safe_join(
        eligible_funds,
        eligible_funds.groupBy("scheme_category").count(),
        ["scheme_category"],
    )

    def find_best_peers(tile: pd.DataFrame) -> pd.DataFrame:
        with np.errstate(all="ignore"):
            return _best_peers_in_tile(tile, min_months)

    tile_matches = group_by_tile(
        with_category_size, "scheme_category", "amfi_code", "count", block_size
    ).applyInPandas(
        find_best_peers,
        "amfi_code bigint, candidates bigint, correlation double, peer_code bigint",
    )
    return tile_matches.groupBy("amfi_code").agg(
        F.sum("candidates").alias("candidate_count"),
        F.max("correlation").alias("correlation"),
        max_by("peer_code", "correlation").alias("peer_code"),
    )


def _best_peers_in_tile(tile: pd.DataFrame, min_months: int) -> pd.DataFrame:
    months, month_index = np.unique(
        np.concatenate(tile["months"].tolist()), return_inverse=True
    )
    returns = np.full((len(tile), len(months)), np.nan)
    fund_index = np.repeat(np.arange(len(tile)), tile["months"].map(len))
    returns[fund_index, month_index] = np.concatenate(tile["returns"].tolist())

    left = np.flatnonzero(tile["in_left"])
    right = np.flatnonzero(tile["in_right"])
    house_ids = np.unique(tile["fund_house"], return_inverse=True)[1]
    is_off_diagonal = not (tile["in_left"] & tile["in_right"]).any()
    candidate_counts = np.zeros(len(tile), int)
    best_corr = np.full(len(tile), -np.inf)
    best_peer = np.zeros(len(tile), int)

    def update_best_peers(
        fund_rows: np.ndarray, peer_rows: np.ndarray, corr: np.ndarray
    ) -> None:
        candidate_counts[fund_rows] += np.isfinite(corr).sum(axis=1)
        best_peer[fund_rows] = np.where(
            corr.max(axis=1) > best_corr[fund_rows],
            peer_rows[corr.argmax(axis=1)],
            best_peer[fund_rows],
        )
        best_corr[fund_rows] = np.maximum(best_corr[fund_rows], corr.max(axis=1))

    centred = returns - np.nanmedian(returns, axis=1, keepdims=True)
    for start in range(0, len(left) if len(right) else 0, _CHUNK_ROWS):
        chunk = left[start : start + _CHUNK_ROWS]
        corr, is_unstable = _pairwise_correlations(
            centred[chunk], centred[right], min_months
        )
        for row in np.flatnonzero(is_unstable.any(axis=1)):
            corr[row, is_unstable[row]] = _stable_correlations(
                returns[chunk[row]], returns[right[is_unstable[row]]]
            )
        corr = np.where(
            np.isfinite(corr) & (house_ids[chunk, None] != house_ids[right]),
            corr.clip(-1, 1),
            -np.inf,
        )
        update_best_peers(chunk, right, corr)
        if is_off_diagonal:
            update_best_peers(right, chunk, corr.T)

    codes = tile["amfi_code"].to_numpy()
    best_corr[candidate_counts == 0] = np.nan
    return pd.DataFrame(
        {
            "amfi_code": codes,
            "candidates": candidate_counts,
            "correlation": best_corr,
            "peer_code": codes[best_peer],
        }
    )


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_months: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return Pearson correlations between rows over their overlapping months, and a mask of unstable results.

    The sum-of-squares formula suffers catastrophic cancellation when a series is nearly constant over the overlap.
    """
    has_x, has_y = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    overlap_counts = has_x @ has_y.T
    overlap_counts[overlap_counts < min_months] = np.nan
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    centred_ss_x = sum_sq_x - sum_x**2 / overlap_counts
    centred_ss_y = sum_sq_y - sum_y**2 / overlap_counts
    corr = (x @ y.T - sum_x * sum_y / overlap_counts) / np.sqrt(
        centred_ss_x * centred_ss_y
    )
    return corr, (centred_ss_x < 1e-4 * sum_sq_x) | (centred_ss_y < 1e-4 * sum_sq_y)


def _stable_correlations(
    fund_returns: np.ndarray, peer_returns: np.ndarray
) -> np.ndarray:
    """Return two-pass Pearson correlations, centring each pair on its own means; NaN if either side is constant."""
    overlap_mask = np.isfinite(fund_returns) & np.isfinite(peer_returns)
    x, y = (
        np.where(overlap_mask, side, np.nan) for side in (fund_returns, peer_returns)
    )
    both_vary = (np.nanmin(x, axis=1) < np.nanmax(x, axis=1)) & (
        np.nanmin(y, axis=1) < np.nanmax(y, axis=1)
    )
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in (x, y)
    )
    return np.where(
        both_vary,
        (x * y).sum(axis=1) / np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1)),
        np.nan,
    )
