"""Closes adjusted for dividends, so that payouts count in a stock's return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions import canonical_symbol


def valid_actions(actions: DataFrame, prices: DataFrame) -> DataFrame:
    """Dividends and splits that count for the stocks in ``prices``: symbol, date, cash, ratio.

    Of each action the highest revision counts. Cancelled actions, other types,
    amounts that aren't positive numbers and dates after a stock's last close are left out.
    """
    content = F.struct("symbol", "action_type", "ex_date", "cash_amount", "split_ratio", "cancelled")
    latest = actions.groupBy("action_id").agg(F.max_by(content, "revision").alias("_a")).select("_a.*").where(~F.col("cancelled"))

    def amount(kind: str, c: str):
        return F.when((F.col("action_type") == kind) & (F.col(c) > 0) & ~F.isnan(c), F.col(c))

    found = latest.select(
        canonical_symbol("symbol").alias("symbol"),
        F.col("ex_date").alias("date"),
        amount("dividend", "cash_amount").alias("cash"),
        amount("split", "split_ratio").alias("ratio"),
    ).where("cash IS NOT NULL OR ratio IS NOT NULL")
    last = prices.groupBy("symbol").agg(F.max("date").alias("_last"))
    return found.join(last, "symbol").where(F.col("date") <= F.col("_last")).drop("_last")


def adjusted_returns(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Stored closes with adjusted_close and total_return.

    Closes are already adjusted for splits; dividends are brought to the same
    terms by the stock's later splits. An ex-date lowers all earlier closes by
    the dividend's share of the close before it. ``prices`` should be a written
    table. Output: sector, symbol, date, close, adjusted_close, total_return.
    """
    by_day = Window.partitionBy("symbol").orderBy(F.unix_date("date").desc())
    later_splits = F.product("ratio").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    cash = F.col("cash") / F.coalesce(later_splits, F.lit(1.0))
    dividends = valid_actions(actions, prices).withColumn("cash", cash).where("cash IS NOT NULL")
    rows = prices.select("sector", "symbol", "date", "close").unionByName(dividends.select("symbol", "date", "cash"), allowMissingColumns=True)
    days = rows.groupBy("symbol", "date").agg(F.max("sector").alias("sector"), F.max("close").alias("close"), F.sum("cash").alias("cash"))

    forward = Window.partitionBy("symbol").orderBy("date")
    backward = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    before = F.last("close", ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("_factor", F.lit(1.0) - F.try_divide(F.col("cash"), before))
    days = days.withColumn("_factor", F.when(F.col("_factor") > 0, F.col("_factor")))
    later_factors = F.product("_factor").over(backward.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("adjusted_close", F.col("close") * F.coalesce(later_factors, F.lit(1.0))).where("close IS NOT NULL")
    total = F.try_divide(F.col("adjusted_close"), F.lag("adjusted_close").over(forward)) - F.lit(1.0)
    return days.select("sector", "symbol", "date", "close", "adjusted_close", total.alias("total_return"))
