"""Spark jobs against DuckDB running the library's check SQL on the landed tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from factorlake import jobs
from factorlake.operators import closes, factors, fundamentals, universe
from factorlake.operators import regression as rg
from factorlake.operators.universe import universe_clean
from factorlake.plans import analysis_sql, refresh
from factorlake.sources import payloads, tables
from factorlake.sources.tables import read_table
from factorlake.streaming import feeds

CASES = {
    "universe_clean": (jobs.universe_clean, universe.UNIVERSE_CLEAN_SQL),
    "universe_key_violations": (jobs.universe_key_violations, universe.UNIVERSE_KEY_VIOLATIONS_SQL),
    "sector_list": (jobs.sector_list, universe.SECTOR_LIST_SQL),
    "sector_members": (jobs.sector_members, universe.HEALTH_CARE_MEMBERS_SQL),
    "read_index_levels": (jobs.read_index_levels, tables.MARKET_INDEX_CLOSES_SQL),
    "read_tbill": (jobs.read_tbill, tables.WK52_BANK_DISCOUNT_SQL),
    "daily_risk_free": (jobs.daily_risk_free, factors.DAILY_RISK_FREE_SQL),
    "market_level": (jobs.market_level, factors.MARKET_LEVEL_SQL),
    "parse_fundamentals": (jobs.parse_fundamentals, payloads.PARSED_FUNDAMENTALS_SQL),
    "fundamental_rejects": (jobs.fundamental_rejects, payloads.FUNDAMENTAL_REJECTS_SQL),
    "parse_candles": (jobs.parse_candles, payloads.PARSED_CANDLES_SQL),
    "candle_rejects": (jobs.candle_rejects, payloads.CANDLE_REJECTS_SQL),
    "daily_closes": (jobs.daily_closes, closes.DAILY_CLOSES_SQL),
    "candle_revisions": (jobs.candle_revisions, closes.CANDLE_REVISIONS_SQL),
    "sparse_symbol_report": (jobs.sparse_symbol_report, closes.SYMBOL_COVERAGE_SQL),
    "refresh_sector_prices": (jobs.refresh_sector_prices, closes.SECTOR_PRICES_SQL),
    "latest_prices": (jobs.latest_prices, closes.LATEST_PRICES_SQL),
    "latest_date": (jobs.latest_date, closes.LATEST_DATE_SQL),
    "refresh_fundamentals": (jobs.refresh_fundamentals, fundamentals.FUNDAMENTALS_SNAPSHOT_SQL),
    "eligible_fundamentals": (jobs.eligible_fundamentals, fundamentals.ELIGIBLE_FUNDAMENTALS_SQL),
    "value_buckets": (jobs.value_buckets, fundamentals.VALUE_BUCKETS_SQL),
    "size_buckets": (jobs.size_buckets, fundamentals.SIZE_BUCKETS_SQL),
    "six_portfolios": (jobs.six_portfolios, fundamentals.SIX_PORTFOLIOS_SQL),
    "fundamentals_as_of": (jobs.fundamentals_as_of, fundamentals.FUNDAMENTALS_AS_OF_SQL),
    "fundamentals_at_close": (jobs.fundamentals_at_close, fundamentals.FUNDAMENTALS_AT_CLOSE_SQL),
    "fundamentals_history": (jobs.fundamentals_history, fundamentals.FUNDAMENTALS_HISTORY_SQL),
    "refresh_one_sector": (jobs.refresh_one_sector, closes.HEALTH_CARE_PRICES_SQL),
    "wide_to_long": (jobs.wide_to_long, closes.WIDE_CELLS_SQL),
    "refresh_market_data": (jobs.refresh_market_data, refresh.MANIFEST_SQL),
    "refresh_quality_report": (jobs.refresh_quality_report, refresh.QUALITY_REPORT_SQL),
    "price_history_upsert": (jobs.price_history_upsert, closes.DAILY_CLOSES_SQL),
    "candle_stream_ingest": (jobs.candle_stream_ingest, closes.DAILY_CLOSES_SQL),
    "streaming_latest_close": (jobs.streaming_latest_close, closes.LATEST_CLOSE_ALL_SQL),
    "fundamentals_stream_upsert": (jobs.fundamentals_stream_upsert, feeds.FUNDAMENTALS_LATEST_ANY_SQL),
    "payload_stream_quarantine": (jobs.payload_stream_quarantine, feeds.QUARANTINE_SQL),
    "landing_delay_windows": (jobs.landing_delay_windows, feeds.DELAY_WINDOWS_SQL),
    "feed_outages": (jobs.feed_outages, feeds.FEED_OUTAGES_SQL),
    "excess_return_fits": (jobs.excess_return_fits, analysis_sql.EXCESS_RETURN_FITS_SQL),
}


# Analysis jobs are thin wrappers over stages of one analysis; the tests share
# one analysis per scale and compare each stage with its check SQL.
ANALYSIS_STAGES = {
    "portfolio_prices": lambda a, spark, root: a.portfolio_prices,
    "aligned_panel": lambda a, spark, root: a.aligned_panel,
    "forward_fill": lambda a, spark, root: a.forward_filled,
    "simple_returns": lambda a, spark, root: a.returns,
    "annualized_volatility": lambda a, spark, root: a.volatility,
    "volatility_screen": lambda a, spark, root: __import__(
        "factorlake.operators.panel", fromlist=["x"]).volatility_screen(a.volatility),
    "factor_returns": lambda a, spark, root: a.factor_returns,
    "interpolate_linear": lambda a, spark, root: a.regression_panel,
    "complete_dates": lambda a, spark, root: a.sample_dates,
    "factor_regression": lambda a, spark, root: a.fits,
    "residuals": lambda a, spark, root: rg.residuals(a.regression_input, a.fits),
    "return_attribution": lambda a, spark, root: rg.return_attribution(a.regression_input, a.fits),
    "factor_correlation": lambda a, spark, root: rg.factor_correlation(rg.factor_matrix(a.regression_panel, a.sample_dates)),
    "sector_fit_summary": lambda a, spark, root: rg.sector_fit_summary(
        a.fits, universe_clean(read_table(spark, root, "universe"))),
    "fit_summary": lambda a, spark, root: a.fit_summary,
    "alpha_outliers": lambda a, spark, root: a.alpha_outliers,
    "objective_scores": lambda a, spark, root: a.objective_scores,
    "shortlist": lambda a, spark, root: a.shortlist,
    "budget_allocation": lambda a, spark, root: a.allocation,
    "portfolio_cost": lambda a, spark, root: a.cost,
}

_ANALYSES = {}


def shared_analysis(spark, root):
    if root not in _ANALYSES:
        _ANALYSES[root] = jobs.analysis(spark, root)
    return _ANALYSES[root]


def duck(root, sql):
    con = duckdb.connect()
    for name in tables.SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return round(v.timestamp(), 6)
    return v


def compare(df, cols, expected):
    """Match rows on their non-float columns and compare floats with a relative tolerance."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    idx_f = [i for i, c in enumerate(cols) if c in doubles]
    idx_k = [i for i, c in enumerate(cols) if c not in doubles]

    def split(row):
        row = [norm(v) for v in row]
        return tuple(row[i] for i in idx_k), tuple(row[i] for i in idx_f)

    got = sorted((split(tuple(r[c] for c in cols)) for r in df.collect()), key=lambda t: repr(t[0]))
    want = sorted((split(row) for row in expected), key=lambda t: repr(t[0]))
    assert [g[0] for g in got] == [w[0] for w in want]
    for (_, gf), (_, wf) in zip(got, want):
        for a, b in zip(gf, wf):
            if a is None or b is None:
                assert a is None and b is None
            else:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_check_sql(spark, data_root, scale, name):
    """Each job (its own full plan) against DuckDB."""
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    cols, expected = duck(root, sql)
    df = job(spark, root)
    assert df.columns == cols
    compare(df, cols, expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ANALYSIS_STAGES))
def test_analysis_matches_check_sql(spark, data_root, scale, name):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    sql = getattr(analysis_sql, f"{name.upper()}_SQL")
    cols, expected = duck(root, sql)
    df = ANALYSIS_STAGES[name](shared_analysis(spark, root), spark, root)
    assert df.columns == cols
    compare(df, cols, expected)
