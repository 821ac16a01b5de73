"""Scoring of the fits, the shortlist and the budgeted share allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions import round_half_even

W_FIT = 0.0008
W_ALPHA = 0.9992
OUTLIER_Z = 6.0
BUDGET = 10_000.0
PICKS = 10

# Hash buckets per group for the first level of a grouped top-k.
TOP_K_BUCKETS = 64


def fit_summary(fits: DataFrame, by=()) -> DataFrame:
    """One row over ok fits: fits, max_rsquared, max_alpha, mean_alpha, std_alpha."""
    ok = fits.where(F.col("status") == "ok")
    n = F.count(F.lit(1))
    return ok.groupBy(*by).agg(
        n.alias("fits"),
        F.max("rsquared").alias("max_rsquared"),
        F.max("alpha").alias("max_alpha"),
        F.avg("alpha").alias("mean_alpha"),
        F.when(n >= 2, F.stddev_samp("alpha")).alias("std_alpha"),
    )


def _with_z(fits: DataFrame, summary: DataFrame, by=()) -> DataFrame:
    """Ok fits with the summary attached (one summary row per ``by`` group) and std_from_mean."""
    by = list(by)
    ok = fits.where(F.col("status") == "ok")
    raw = F.try_divide(F.abs(F.col("alpha") - F.col("mean_alpha")), F.when(F.col("std_alpha") != 0, F.col("std_alpha")))
    attached = ok.join(F.broadcast(summary), by) if by else ok.crossJoin(F.broadcast(summary))
    return attached.withColumn("std_from_mean", round_half_even(raw, 2))


def alpha_outliers(fits: DataFrame, summary: DataFrame, z: float = OUTLIER_Z, by=()) -> DataFrame:
    """Ok fits whose rounded distance from the mean alpha is ``z`` or more standard deviations."""
    return _with_z(fits, summary, by).where(F.col("std_from_mean") >= F.lit(z)).select(
        *by, "symbol", "alpha", "std_from_mean"
    )


def objective_scores(
    fits: DataFrame,
    summary: DataFrame,
    z: float = OUTLIER_Z,
    w_fit: float = W_FIT,
    w_alpha: float = W_ALPHA,
    by=(),
) -> DataFrame:
    """Ok fits that are not outliers, scored by distance from the best R-squared and alpha.

    The maxima come from ``summary``, taken before outliers were removed.
    Lower objective is better.
    """
    scored = _with_z(fits, summary, by).where(
        F.col("std_from_mean").isNull() | (F.col("std_from_mean") < F.lit(z))
    )
    objective = F.lit(w_fit) * F.pow(F.col("rsquared") - F.col("max_rsquared"), 2) + F.lit(w_alpha) * F.pow(
        F.col("alpha") - F.col("max_alpha"), 2
    )
    return scored.select(
        *by, "symbol", "alpha", "beta_market", "beta_smb", "beta_hml", "rsquared", "std_from_mean",
        objective.alias("objective"),
    )


def shortlist(scores: DataFrame, n: int = PICKS, by=()) -> DataFrame:
    """The ``n`` lowest objectives (NULLs last, ties to the smaller symbol), ranked 1..n.

    Planned as a top-k (TakeOrderedAndProject): each partition keeps its own
    n best rows, so only n rows per partition meet in the final task. With
    ``by`` the top n are taken per group.
    """
    by = list(by)
    order = [F.col("objective").asc_nulls_last(), F.col("symbol")]
    if by:
        # Two-level top-k: the n best of each hash bucket of symbols, then the n
        # best of those per group. Exact, and no task ranks a whole group.
        bucket = F.pmod(F.xxhash64("symbol"), F.lit(TOP_K_BUCKETS))
        local = F.row_number().over(Window.partitionBy(*by, bucket).orderBy(*order))
        candidates = scores.withColumn("_local", local).where(F.col("_local") <= n)
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        ranked = candidates.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
        return ranked.select(*by, "rank", "symbol", "objective", "alpha", "rsquared")
    top = scores.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "symbol", "objective", "alpha", "rsquared")


def sector_neutral_shortlist(scores: DataFrame, clean_universe: DataFrame, n: int = PICKS, max_per_sector: int = 2) -> DataFrame:
    """The ``n`` lowest objectives with at most ``max_per_sector`` of one sector, in the order of ``shortlist``.

    Going down the order and passing over full sectors picks the best of each
    sector, and of those the best overall: two distributed top-k steps.
    """
    best = shortlist(scores.join(clean_universe, "symbol"), max_per_sector, by=["sector"])
    picks = shortlist(best, n)
    return picks.join(clean_universe, "symbol").select("rank", "symbol", "sector", "objective", "alpha", "rsquared")


def budget_allocation(
    picks: DataFrame, prices: DataFrame, budget: float = BUDGET, n: int = PICKS, by=()
) -> DataFrame:
    """Whole shares at the latest close for an equal split of the budget over ``n`` picks.

    shares = budget / n / price rounded half to even; subtotal = shares x price.
    ``prices`` is the output of ``latest_prices``.
    """
    target = F.lit(float(budget) / n)
    by = list(by)
    joined = picks.join(prices.select(*by, "symbol", F.col("close").alias("price")), [*by, "symbol"], "left")
    shares = F.bround(F.try_divide(target, F.col("price")), 0).cast("bigint")
    return joined.select(
        *by,
        "symbol",
        shares.alias("shares"),
        "price",
        (shares * F.col("price")).alias("subtotal"),
        "rsquared",
        "alpha",
    )


def portfolio_cost(allocation: DataFrame) -> DataFrame:
    """One row: picks and total cost rounded to cents (0 when there are no picks)."""
    return allocation.agg(
        F.count(F.lit(1)).alias("picks"),
        round_half_even(F.coalesce(F.sum("subtotal"), F.lit(0.0)), 2).alias("total"),
    )
