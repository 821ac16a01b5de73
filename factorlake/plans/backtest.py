"""Back-test: the whole analysis as of each refresh date, without look-ahead.

All runs form one Spark plan keyed by ``run_date``: every row is tagged with
each run that may see it (fetched before the run's cut-off, dated inside its
one-year window), and every stage of the analysis groups, partitions and joins
on the run key in front of its own keys. The runs table has one row per run
date, so attaching it is a broadcast of a bounded list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions import utc_date
from factorlake.operators.closes import daily_closes, latest_closes, sector_candidates, sector_prices
from factorlake.operators.fundamentals import latest_fundamentals
from factorlake.operators.universe import universe_clean
from factorlake.plans.analysis import FactorAnalysis
from factorlake.session import materialize
from factorlake.sources.payloads import candle_rows, parse_fundamentals

RUN_KEY = "run_date"


def refresh_dates(fundamental_payloads: DataFrame) -> DataFrame:
    """Distinct UTC fetch dates that fall on the 2nd or 15th of a month: run_date."""
    days = fundamental_payloads.select(utc_date("fetched_at").alias(RUN_KEY)).distinct()
    return days.where(F.dayofmonth(RUN_KEY).isin(2, 15))


def run_table(spark: SparkSession, fundamental_payloads: DataFrame, run_dates=None) -> DataFrame:
    """One row per run: run_date, its cut-off instant (midnight UTC) and its price window."""
    if run_dates is None:
        runs = refresh_dates(fundamental_payloads)
    else:
        runs = spark.createDataFrame([(d,) for d in run_dates], f"{RUN_KEY} date")
    midnight_utc = F.timestamp_micros(F.unix_date(RUN_KEY).cast("bigint") * F.lit(86_400_000_000))
    return runs.select(
        RUN_KEY,
        midnight_utc.alias("_cutoff"),
        F.add_months(RUN_KEY, -12).alias("_start"),
        F.col(RUN_KEY).alias("_end"),
    )


def arrival_periods(runs: DataFrame) -> DataFrame:
    """Per run, the span of fetch times that it is the first to see: _arrival (its cut-off) and _since."""
    # The runs are a short list, so ordering them in one task is fine.
    since = F.lag("_cutoff").over(Window.orderBy("_cutoff"))
    return runs.select(F.col("_cutoff").alias("_arrival"), since.alias("_since"))


def _arrived():
    return (F.col("fetched_at") < F.col("_arrival")) & (F.col("_since").isNull() | (F.col("fetched_at") >= F.col("_since")))


def as_of_analysis(
    spark: SparkSession,
    universe: DataFrame,
    fundamental_payloads: DataFrame,
    candle_payloads: DataFrame,
    index_levels: DataFrame,
    tbill_rates: DataFrame,
    run_dates=None,
) -> FactorAnalysis:
    """The analysis of every run date as one ``FactorAnalysis`` keyed by run_date.

    Each run sees fundamentals and candles fetched before its cut-off (D
    00:00 UTC) and prices, index levels and bill rates dated in
    [D - 1 year, D); the sector calendars and the missing-close rule are
    recomputed inside that window.
    """
    by = [RUN_KEY]
    runs = materialize(run_table(spark, fundamental_payloads, run_dates))
    seen = F.broadcast(runs)
    clean = materialize(universe_clean(universe))

    parsed = parse_fundamentals(fundamental_payloads).join(seen, F.col("fetched_at") < F.col("_cutoff"))
    fundamentals = materialize(latest_fundamentals(parsed, clean, by=by))

    # Of the responses that a run is the first to see, one close per day is kept; only those are repeated for later runs.
    arrived = candle_rows(candle_payloads).join(F.broadcast(arrival_periods(runs)), _arrived())
    arrived = materialize(latest_closes(arrived, ["_arrival"]))
    visible = (F.col("_arrival") <= F.col("_cutoff")) & (F.col("date") >= F.col("_start")) & (F.col("date") < F.col("_end"))
    closes = daily_closes(arrived.join(seen, visible), by)
    prices = materialize(sector_prices(sector_candidates(closes, clean, by=by), by=by))

    windows = runs.select(RUN_KEY, "_start", "_end")
    return FactorAnalysis(fundamentals, prices, index_levels, tbill_rates, by=by, windows=windows)


def as_of_allocations(
    spark: SparkSession,
    universe: DataFrame,
    fundamental_payloads: DataFrame,
    candle_payloads: DataFrame,
    index_levels: DataFrame,
    tbill_rates: DataFrame,
    run_dates=None,
) -> DataFrame:
    """Allocation per run date D from data known before D.

    A run whose data leaves a portfolio empty, or has no fundamentals,
    contributes no rows. Output: run_date plus the allocation columns.
    """
    run = as_of_analysis(
        spark, universe, fundamental_payloads, candle_payloads, index_levels, tbill_rates, run_dates
    )
    return run_allocations(run)


def run_allocations(run: FactorAnalysis) -> DataFrame:
    """Allocations of a keyed analysis, without runs that leave a portfolio empty."""
    return run.allocation.join(run.complete_groups(), [RUN_KEY], "left_semi")


def beta_drift(run: FactorAnalysis) -> DataFrame:
    """How each stock's fitted exposures moved between consecutive back-test runs.

    Over the ok fits of a keyed analysis: per stock and run date with an ok
    fit at the stock's previous run date, the exposures and their changes.
    Output: symbol, run_date, previous_run_date, beta_market, beta_smb,
    beta_hml, alpha, d_beta_market, d_beta_smb, d_beta_hml, d_alpha. Each
    stock's history is bounded by the number of run dates.
    """
    ok = run.fits.join(run.complete_groups(), [RUN_KEY], "left_semi").where(F.col("status") == "ok")
    by_run = Window.partitionBy("symbol").orderBy(RUN_KEY)
    cols = ["beta_market", "beta_smb", "beta_hml", "alpha"]
    prev = ok.select(
        "symbol", RUN_KEY, *cols,
        F.lag(RUN_KEY).over(by_run).alias("previous_run_date"),
        *[F.lag(c).over(by_run).alias(f"_p_{c}") for c in cols],
    ).where(F.col("previous_run_date").isNotNull())
    return prev.select(
        "symbol", RUN_KEY, "previous_run_date", *cols,
        *[(F.col(c) - F.col(f"_p_{c}")).alias(f"d_{c}") for c in cols],
    )
