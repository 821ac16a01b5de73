"""Round trips of the file readers and writers."""

import pytest
from pyspark.sql import functions as F

from factorlake.plans.refresh import refresh_sector_prices
from factorlake.sources.sinks import quarantine_batch, write_report
from factorlake.sources.tables import read_table, read_universe
from factorlake.sources.wide import export_wide_tables, wide_to_long
from conftest import rows


def test_ticker_list_is_read_by_column_name(spark, tmp_path):
    # Made-up names with all that could split or shift a record.
    lines = ['Sector,security_name,Symbol', '"Non-Energy Minerals","Zoë ""Z"", Ltd\nsecond line",ab', ',plain, CD/e ', 'Health Care,"a,b", ab', ',plain, CD/e ']
    want = [("Non_Energy_Minerals", "ab"), ("Health_Care", " ab"), (None, " CD/e "), (None, " CD/e ")]
    path = tmp_path / "list.csv"
    path.write_text("\n".join(lines) + "\n")
    found = read_universe(spark, str(path))
    assert found.columns == ["symbol", "sector"]
    assert sorted(map(str, ((r["sector"], r["symbol"]) for r in found.collect()))) == sorted(map(str, want))
    swapped = tmp_path / "swapped.csv"
    swapped.write_text('Symbol,Sector\nab,Non-Energy Minerals\n" ab",""\n')
    assert rows(read_universe(spark, str(swapped)), "symbol") == [(" ab",), ("ab",)]
    assert {r["sector"] for r in read_universe(spark, str(swapped)).collect()} == {"Non_Energy_Minerals", None}


def test_ticker_list_without_a_needed_column_is_refused(spark, tmp_path):
    for header, missing in (("Symbol,Branch", "Sector"), ("Ticker,Sector", "Symbol")):
        path = tmp_path / f"{missing}.csv"
        path.write_text(f"{header}\na,b\n")
        with pytest.raises(ValueError, match=missing):
            read_universe(spark, str(path))


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 2, 400.0), ("b", 0, 2000.0)], "symbol string, shares bigint, price double")
    path = str(tmp_path / "report")
    write_report(df, path)
    back = spark.read.option("header", True).schema(df.schema).csv(path)
    assert rows(back) == rows(df)
    write_report(df, str(tmp_path / "report_parquet"), fmt="parquet")
    assert rows(spark.read.parquet(str(tmp_path / "report_parquet"))) == rows(df)


def test_rejects_are_quarantined_once(spark, tmp_path):
    path = str(tmp_path / "rejects")
    batch = lambda *ids: spark.createDataFrame([(i, "bad json") for i in ids], "fetch_id bigint, reason string")
    quarantine_batch(batch(1, 2), path, "batch", 0)
    quarantine_batch(batch(2, 3), path, "batch", 1)  # response 2 is delivered again
    quarantine_batch(batch(2, 3), path, "batch", 1)  # the batch is applied again after a stop
    found = spark.read.parquet(path).select("fetch_id", "batch").collect()
    assert sorted(map(tuple, found)) == [(1, 0), (2, 0), (3, 1)]


def test_wide_export_round_trip(spark, sf0001, tmp_path):
    prices = refresh_sector_prices(read_table(spark, sf0001, "universe"), read_table(spark, sf0001, "candle_payloads"))
    loc = str(tmp_path / "wide")
    export_wide_tables(prices, loc)
    sectors = [r["sector"] for r in prices.select("sector").distinct().collect()]
    tables = {s: spark.read.parquet(f"{loc}/{s}") for s in sectors}
    long = wide_to_long(tables)
    assert rows(long.where(F.col("close").isNotNull())) == rows(prices)
