"""Long (kind, series, date, value) panels: calendars, gap filling and returns.

A panel is dense once every series has one row per calendar date. The dense
grid is built by attaching the calendar (one row holding the sorted dates,
bounded by the number of trading days) to each series and exploding it, then
merged with the observed rows in one aggregation. That aggregation and all the
per-series windows after it share one hash partitioning by (kind, series), so
densifying, filling and differencing cost a single shuffle of the panel.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS = ("kind", "series")


def calendar_row(dates: DataFrame, by=()) -> DataFrame:
    """One row (per ``by`` group) with ``_cal``: the sorted distinct dates of ``dates``."""
    by = list(by)
    return (
        dates.select(*by, "date")
        .where(F.col("date").isNotNull())
        .distinct()
        .groupBy(*by)
        .agg(F.sort_array(F.collect_set("date")).alias("_cal"))
    )


def expand_on_calendar(keys: DataFrame, dates: DataFrame, by=()) -> DataFrame:
    """Every row of ``keys`` repeated once per calendar date (adds ``date``).

    With ``by`` each group has its own calendar, joined on the group keys;
    the calendars table has one row per group.
    """
    by = list(by)
    cal = calendar_row(dates, by)
    cols = keys.columns
    attached = keys.join(F.broadcast(cal), by) if by else keys.crossJoin(F.broadcast(cal))
    return attached.select(*cols, F.explode("_cal").alias("date"))


def densify(rows: DataFrame, dates: DataFrame, keys=SERIES_KEYS, on_calendar: bool = True, by=()) -> DataFrame:
    """One row per series and calendar date; value NULL where the series has none.

    ``rows`` holds keys, date and value with at most one row per key and date.
    Pass ``on_calendar=False`` when some rows may fall off the calendar; they
    are then dropped by a semi-join with the (broadcast, trading-day sized)
    calendar.
    """
    by = list(by)
    keys = [*by, *keys]
    series = rows.select(*keys).distinct()
    grid = expand_on_calendar(series, dates, by).withColumn("value", F.lit(None).cast("double"))
    observed = rows.select(*keys, "date", "value")
    if not on_calendar:
        observed = observed.join(F.broadcast(dates.select(*by, "date").distinct()), [*by, "date"], "left_semi")
    merged = grid.unionByName(observed).repartition(*keys)
    return merged.groupBy(*keys, "date").agg(F.max("value").alias("value"))


def _by_date(keys=SERIES_KEYS):
    return Window.partitionBy(*keys).orderBy("date")


def forward_fill(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Latest non-NULL value at or before each date, per series."""
    running = _by_date(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panel.withColumn("value", F.last("value", ignorenulls=True).over(running))


def simple_returns(filled: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """value / previous calendar date's value - 1 per series, first panel date removed.

    ``filled`` must be dense (see ``densify``). NULL when either value is NULL
    or the previous one is 0. Output: keys, date, ret.
    """
    keys = list(keys)
    by_date = _by_date(keys)
    prev = F.lag("value").over(by_date)
    rets = filled.withColumn("ret", F.try_divide(F.col("value"), prev) - F.lit(1.0))
    # The panel is dense, so each series' first row is the panel's first date.
    rets = rets.withColumn("_row", F.row_number().over(by_date))
    return rets.where(F.col("_row") > 1).select(*keys, "date", "ret")


def interpolate_linear(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Fill inner gaps linearly by row position; repeat the last value; keep leading NULLs.

    ``panel`` must be dense. Positions count calendar rows, not elapsed days.
    The next known value comes from a running frame over a descending sort,
    so each row is visited a constant number of times.
    """
    keys = list(keys)
    asc = _by_date(keys)
    desc = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    running_asc = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_desc = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("_pos").alias("p"), F.col("value").alias("v")))
    df = panel.withColumn("_pos", F.row_number().over(asc))
    df = df.withColumn("_known", known)
    df = df.withColumn("_prev", F.last("_known", ignorenulls=True).over(running_asc))
    df = df.withColumn("_next", F.last("_known", ignorenulls=True).over(running_desc))
    step = (F.col("_next.v") - F.col("_prev.v")) * (F.col("_pos") - F.col("_prev.p")) / (
        F.col("_next.p") - F.col("_prev.p")
    )
    filled = (
        F.when(F.col("value").isNotNull(), F.col("value"))
        .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
        .when(F.col("_next").isNull(), F.col("_prev.v"))
        .otherwise(F.col("_prev.v") + step)
    )
    return df.select(*keys, "date", filled.alias("value"))


def annualized_volatility(returns: DataFrame, periods: int = 252, by=()) -> DataFrame:
    """Sample standard deviation of each series' returns times sqrt(periods).

    Output: kind, series, observations, volatility (NULL with fewer than two returns).
    """
    n = F.count("ret")
    vol = F.when(n >= 2, F.stddev_samp("ret") * F.lit(float(periods) ** 0.5))
    return returns.groupBy(*by, "kind", "series").agg(n.alias("observations"), vol.alias("volatility"))


def volatility_screen(volatility: DataFrame, max_vol: float = 0.2, by=()) -> DataFrame:
    """Stocks whose annualized volatility is below ``max_vol``: symbol, volatility."""
    return volatility.where(
        (F.col("kind") == "stock") & (F.col("volatility") < F.lit(max_vol))
    ).select(*by, F.col("series").alias("symbol"), "volatility")


def complete_dates(panel: DataFrame, by=()) -> DataFrame:
    """Dates on which every series has a value; stocks without any value are set aside first."""
    by = list(by)
    series = Window.partitionBy(*by, *SERIES_KEYS)
    has_any = F.max(F.col("value").isNotNull()).over(series)
    counted = panel.withColumn("_keep", (F.col("kind") != "stock") | has_any).where("_keep")
    return (
        counted.groupBy(*by, "date")
        .agg(F.count("value").alias("_values"), F.count(F.lit(1)).alias("_series"))
        .where(F.col("_values") == F.col("_series"))
        .select(*by, "date")
    )


def exponential_volatility(returns: DataFrame, decay: float = 0.94, periods: int = 252, block: int = 256) -> DataFrame:
    """Annualized volatility of each series on every date, older returns counting less and less.

    The variance starts as the first squared return; later ones take ``decay`` of the
    variance before and the rest from the squared return. NULL returns are passed over.
    Within a block of rows the weighted sum is a running sum scaled by powers of the
    decay, which stay within range; the variance at each block's end is carried on to the
    next ones. Output: kind, series, date, volatility.
    """
    block = min(block, max(1, int(200 / -math.log(decay))))
    series = Window.partitionBy(*SERIES_KEYS)
    row = F.row_number().over(series.orderBy("date")) - 1
    known = returns.where("ret IS NOT NULL").select(*SERIES_KEYS, "date", "ret", row.alias("row"))
    place = F.col("row") % block
    weight = F.when(F.col("row") == 0, 1.0).otherwise(1 - decay)
    inner = F.pow(F.lit(decay), place) * F.sum(weight * F.col("ret") ** 2 * F.pow(F.lit(decay), -place)).over(
        Window.partitionBy(*SERIES_KEYS, F.floor(F.col("row") / block)).orderBy("date")
    )
    rows = known.withColumn("inner", inner)
    ends = F.collect_list(F.when(place == block - 1, F.col("inner")))
    earlier = ends.over(series.orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    before = F.reduce(earlier, F.lit(0.0), lambda variance, end: variance * decay**block + end)
    variance = F.col("inner") + F.pow(F.lit(decay), place + 1) * before
    return rows.select(*SERIES_KEYS, "date", F.sqrt(variance * periods).alias("volatility"))
