"""Table sinks: whole-table replace, per-sector replace, quarantine and reports.

Paths may live on any Hadoop-compatible file system; listing goes through the
session's Hadoop configuration, never the local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` as a whole."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_sector_partitions(df: DataFrame, path: str, column: str = "sector") -> None:
    """Replace only the partitions of ``column`` present in ``df``; others stay.

    Rows are range-partitioned by (sector, symbol, date) first, so each task
    writes a contiguous slice: few files per sector, and a very large sector is
    split over several tasks instead of one.
    """
    keys = [c for c in (column, "symbol", "date") if c in df.columns]
    (
        df.repartitionByRange(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def quarantine_batch(rejects: DataFrame, path: str, key: str, number: int) -> None:
    """Write a batch's rejects to ``path/key=number``, without responses that a batch of a lower number holds.

    A batch applied again replaces its own rejects.
    """
    spark = rejects.sparkSession
    fs, root = hadoop_path(spark, path)
    if fs.exists(root):
        stored = spark.read.schema(f"fetch_id bigint, {key} bigint").parquet(path)
        earlier = stored.where(F.col(key) < number).select("fetch_id")
        rejects = rejects.join(earlier, "fetch_id", "left_anti").select(*rejects.columns)
    rejects.write.mode("overwrite").parquet(f"{path}/{key}={number}")


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a report (scores, allocation) as CSV files with a header, or Parquet."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path for ``path``, from the session's configuration."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath
