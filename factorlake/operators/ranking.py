"""Exact global ranks without funnelling rows through one partition.

``Window.orderBy`` without ``partitionBy`` moves every row to a single task.
Instead the rows are range-partitioned by a total order (Spark samples the
sort keys, so a heavily tied value is split across partitions by the tie
breaker), each row's position inside its partition is read from
``monotonically_increasing_id``, and each partition's offset is the number of
rows in the partitions before it. The per-partition counts have one row per
partition, a bound fixed by the shuffle partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(
    df: DataFrame, order_by: list, rank_col: str = "rank", total_col: str | None = None, by=()
) -> DataFrame:
    """Add a 1-based rank by ``order_by`` ascending; ``order_by`` must be a total order.

    Optionally add ``total_col`` with the number of rows. With ``by`` the rank
    and total restart in each group: rows are sorted by (by, order_by), and a
    group's ranks are its global positions minus its first position. The
    sorted rows are written once so that the counted partitions and the ranked
    rows are the same physical rows.
    """
    by = list(by)
    positioned = materialize(df.orderBy(*by, *order_by).withColumn("_id", F.monotonically_increasing_id()))
    positioned = positioned.withColumn("_part", F.shiftright("_id", _ROW_BITS))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    every_partition = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(every_partition), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    ranked = positioned.join(F.broadcast(offsets), "_part")
    local = F.col("_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    ranked = ranked.withColumn(rank_col, F.col("_offset") + local + F.lit(1))
    if by:
        groups = ranked.groupBy(*by).agg(F.min(rank_col).alias("_first"), F.count(F.lit(1)).alias("_group_n"))
        ranked = (
            ranked.join(groups, by)
            .withColumn(rank_col, F.col(rank_col) - F.col("_first") + F.lit(1))
            .withColumn("_total", F.col("_group_n"))
            .drop("_first", "_group_n")
        )
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_total"))
    return ranked.drop("_id", "_part", "_offset", "_total")
