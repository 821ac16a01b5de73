"""Session-level helpers: shared work folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (session setting or the SparkContext's
    checkpoint directory). Only when neither is set does it fall back to a
    ``_checkpoints`` folder under the warehouse, which is shared storage on a
    cluster, and registers it with the SparkContext.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Base folder for tables a job stores: beside the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return base + "/factorlake"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared checkpoint folder.

    Used where one intermediate result feeds several later stages (the close
    table, the return panel, the regression input), so that it is computed
    once, lost executors re-read it instead of re-parsing the payloads, and
    later joins see its real size.
    """
    spark = _spark_of(df)
    path = f"{checkpoint_dir(spark).rstrip('/')}/factorlake-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
