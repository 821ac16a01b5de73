"""Comparing all members of groups within tasks, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = 1024


def in_tiles(rows: DataFrame, group: str, size: Column, member: str) -> DataFrame:
    """Rows dealt out by group and tile, next to each other.

    A group of up to TILE members is one tile. A larger one is split into blocks,
    and every two blocks meet in one tile, so no task gets a whole large group.
    """
    n = F.ceil(size / TILE).cast("int")
    tiled = (
        rows.withColumn("blocks", n)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("tile", F.least("block", "other") * F.lit(2**20).cast("long") + F.greatest("block", "other"))
        .drop("other", "blocks")
    )
    return tiled.repartition(group, "tile").sortWithinPartitions(group, "tile")


def groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of rows with equal keys; a run may lie in several batches."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        rest = rest.reset_index(drop=True)
        values = rest[keys].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)]))
        for start, end in zip(starts[:-1], starts[1:]):
            yield rest.iloc[start:end]
        rest = rest.iloc[starts[-1] :]
    if rest is not None:
        yield rest


def sides(tile: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of the two blocks that meet in a tile; twice the same ones if it has one block."""
    first = (tile["block"] == tile["block"].min()).to_numpy()
    left, right = np.flatnonzero(first), np.flatnonzero(~first)
    return (left, right) if len(right) else (left, left)
