"""Results do not depend on how the inputs are split or how many shuffle partitions run."""

import pytest

from factorlake.plans import refresh as rf
from factorlake.plans.analysis import FactorAnalysis
from factorlake.session import materialize
from factorlake.sources.tables import read_table
from conftest import rows


def fits_with(spark, root, input_parts, shuffle_parts):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_parts))
    try:
        t = {n: read_table(spark, root, n).repartition(input_parts)
             for n in ("universe", "fundamental_payloads", "candle_payloads", "index_levels", "tbill_rates")}
        a = FactorAnalysis(
            materialize(rf.refresh_fundamentals(t["universe"], t["fundamental_payloads"])),
            materialize(rf.refresh_sector_prices(t["universe"], t["candle_payloads"])),
            t["index_levels"],
            t["tbill_rates"],
        )
        return rows(a.fits), rows(a.allocation)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_fits_independent_of_partitioning(spark, sf0001):
    fits_a, alloc_a = fits_with(spark, sf0001, 1, 3)
    fits_b, alloc_b = fits_with(spark, sf0001, 7, 11)
    assert [f[0] for f in fits_a] == [f[0] for f in fits_b]
    for a, b in zip(fits_a, fits_b):
        assert a[-2:] == b[-2:]
        assert [x for x in a[1:-2]] == pytest.approx([x for x in b[1:-2]], rel=1e-9, abs=1e-12)
    assert [r[:2] for r in alloc_a] == [r[:2] for r in alloc_b]
