"""What came of the back-test's allocations: turnover, returns and the worth of its forecasts.

Run dates are a short list (two a month), so tables with one row per run are
ordered in one task and broadcast. Closes are reduced to one per stock and run
before anything is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.operators import panel as pn
from factorlake.session import materialize


def portfolio_turnover(allocations: DataFrame) -> DataFrame:
    """Per run date with picks, how many of the previous run's picks it replaces.

    Output: run_date, previous_run_date, picks, replaced, turnover (the replaced
    share of the previous picks); the last two are NULL on the first run date.
    """
    picks = allocations.select("run_date", "symbol").distinct()
    in_order = Window.orderBy("run_date")
    runs = picks.groupBy("run_date").agg(F.count("*").alias("picks"))
    runs = runs.withColumn("previous_run_date", F.lag("run_date").over(in_order)).withColumn("_before", F.lag("picks").over(in_order))
    earlier = picks.withColumnRenamed("run_date", "previous_run_date").join(runs.select("run_date", "previous_run_date"), "previous_run_date")
    gone = earlier.join(picks, ["run_date", "symbol"], "left_anti").groupBy("run_date").agg(F.count("*").alias("_gone"))
    replaced = F.when(F.col("_before").isNotNull(), F.coalesce("_gone", F.lit(0)))
    return runs.join(gone, "run_date", "left").select(
        "run_date", "previous_run_date", "picks", replaced.alias("replaced"), (replaced / F.col("_before")).alias("turnover")
    )


def moves_between_runs(levels: DataFrame, runs: DataFrame) -> DataFrame:
    """Every series' latest known value before each run date and before the next one.

    ``levels`` has series, date and value, ``runs`` run_date. Output: series,
    run_date, next_run_date, start, end; the last run date has no row. A series
    that ends keeps its last value.
    """
    periods = runs.select("run_date", F.lag("run_date").over(Window.orderBy("run_date")).alias("_since"))
    inside = (F.col("date") < F.col("run_date")) & (F.col("_since").isNull() | (F.col("date") >= F.col("_since")))
    latest = levels.where(F.col("value").isNotNull()).join(F.broadcast(periods), inside)
    latest = latest.groupBy("series", "run_date").agg(F.max_by("value", "date").alias("value"))
    latest = materialize(latest.withColumnRenamed("run_date", "date"))
    panel = pn.densify(latest, runs.select(F.col("run_date").alias("date")), keys=("series",))
    by_run = Window.partitionBy("series").orderBy("date")
    return pn.forward_fill(panel, ("series",)).select(
        "series",
        F.col("date").alias("run_date"),
        F.lead("date").over(by_run).alias("next_run_date"),
        F.col("value").alias("start"),
        F.lead("value").over(by_run).alias("end"),
    ).where(F.col("next_run_date").isNotNull())


def _growth(start: str, end: str) -> Column:
    return F.try_divide(F.col(end), F.col(start)) - F.lit(1.0)


def _stock_moves(closes: DataFrame, runs: DataFrame) -> DataFrame:
    levels = closes.select(F.col("symbol").alias("series"), "date", F.col("close").alias("value"))
    return moves_between_runs(levels, runs).withColumnRenamed("series", "symbol")


def backtest_performance(allocations: DataFrame, closes: DataFrame, market: DataFrame) -> DataFrame:
    """Return of each run's shares, held until the next run, beside the market's.

    ``closes`` are today's daily closes, ``market`` the market level. Output:
    run_date, next_run_date, cost, value, portfolio_return, market_return,
    excess_return; the last run date has no row.
    """
    runs = materialize(allocations.select("run_date").distinct())
    held = closes.join(allocations.select("symbol").distinct(), "symbol", "left_semi")
    # A pick without any close before the next run counts for nothing, but its run keeps its row.
    ends = runs.select("run_date", F.lead("run_date").over(Window.orderBy("run_date")).alias("next_run_date")).where("next_run_date IS NOT NULL")
    worth = allocations.join(_stock_moves(held, runs).drop("next_run_date"), ["symbol", "run_date"], "left")
    worth = worth.groupBy("run_date").agg(F.sum(F.col("shares") * F.col("start")).alias("cost"), F.sum(F.col("shares") * F.col("end")).alias("value"))
    levels = market.select(F.lit("market").alias("series"), "date", F.col("market").alias("value"))
    moves = moves_between_runs(levels, runs).select("run_date", _growth("start", "end").alias("market_return"))
    returns = ends.join(worth, "run_date").join(moves, "run_date", "left").withColumn("portfolio_return", _growth("cost", "value"))
    return returns.select(
        "run_date", "next_run_date", "cost", "value", "portfolio_return", "market_return",
        (F.col("portfolio_return") - F.col("market_return")).alias("excess_return"),
    )


def correlation(x: str, y: str) -> Column:
    """Pearson correlation as an aggregate; NULL if either column is constant or has fewer than two rows."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def alpha_forecast_check(scores: DataFrame, allocations: DataFrame, closes: DataFrame) -> DataFrame:
    """Per run, how the candidates' alphas and objectives correlate with the returns until the next run.

    Output: run_date, next_run_date, stocks, alpha_correlation,
    objective_correlation; the last run date has no row.
    """
    runs = materialize(allocations.select("run_date").distinct())
    moves = _stock_moves(closes, runs).select("symbol", "run_date", _growth("start", "end").alias("realised")).where("realised IS NOT NULL")
    known = scores.where(F.col("objective").isNotNull()).join(moves, ["symbol", "run_date"])
    found = known.groupBy("run_date").agg(
        F.count("*").alias("stocks"),
        correlation("alpha", "realised").alias("alpha_correlation"),
        correlation("objective", "realised").alias("objective_correlation"),
    )
    ends = runs.select("run_date", F.lead("run_date").over(Window.orderBy("run_date")).alias("next_run_date")).where("next_run_date IS NOT NULL")
    return ends.join(found, "run_date", "left").select(
        "run_date", "next_run_date", F.coalesce("stocks", F.lit(0)).cast("bigint").alias("stocks"), "alpha_correlation", "objective_correlation"
    )
