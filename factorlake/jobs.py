"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

The folder holds ``universe``, ``fundamental_payloads``, ``candle_payloads``,
``index_levels`` and ``tbill_rates`` as ``<name>.parquet``. Every job reads the
whole tables it needs and returns a DataFrame; jobs that store tables write
them under a fresh run folder beside the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions import utc_date
from factorlake.operators import closes as cl
from factorlake.operators import fundamentals as fd
from factorlake.operators import low_risk
from factorlake.operators import monitoring as mon
from factorlake.operators import panel as pn
from factorlake.operators import portfolios as pf
from factorlake.operators import regression as rg
from factorlake.operators import universe as un
from factorlake.operators.adjustments import adjusted_returns as _adjusted_returns
from factorlake.operators.factors import daily_risk_free as _daily_risk_free
from factorlake.operators.factors import market_level as _market_level
from factorlake.operators.selection import sector_neutral_shortlist as _sector_neutral_shortlist
from factorlake.plans import performance as pe
from factorlake.plans import refresh as rf
from factorlake.plans.analysis import FactorAnalysis
from factorlake.plans.analysis import analyze_stored_tables as _analyze_stored_tables
from factorlake.plans.backtest import as_of_allocations as _as_of_allocations
from factorlake.plans.backtest import as_of_analysis as _as_of_analysis
from factorlake.plans.backtest import beta_drift as _beta_drift
from factorlake.plans.backtest import run_allocations
from factorlake.plans.upsert import price_history_upsert as _price_history_upsert
from factorlake.session import materialize, new_run_dir
from factorlake.sources import payloads as pl
from factorlake.sources.sinks import write_sector_partitions
from factorlake.sources.tables import read_index_levels as _read_index_levels
from factorlake.sources.tables import read_table
from factorlake.sources.tables import read_tbill as _read_tbill
from factorlake.sources.wide import export_wide_tables as _export_wide_tables
from factorlake.sources.wide import long_to_wide as _long_to_wide
from factorlake.sources.wide import wide_to_long as _wide_to_long
from factorlake.sources.wide import wide_sector_tables
from factorlake.streaming import feeds as st


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return rf.refresh_fundamentals(_t(spark, root, "universe"), _t(spark, root, "fundamental_payloads"))


def _closes(spark: SparkSession, root: str) -> DataFrame:
    return rf.refresh_sector_prices(_t(spark, root, "universe"), _t(spark, root, "candle_payloads"))


# Universe
def universe_clean(spark: SparkSession, root: str) -> DataFrame:
    """One row per canonical symbol with its single normalized sector."""
    return un.universe_clean(_t(spark, root, "universe"))


def universe_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Symbols listed on several lines and whether their sectors conflict."""
    return un.universe_key_violations(_t(spark, root, "universe"))


def sector_list(spark: SparkSession, root: str) -> DataFrame:
    """Sectors a refresh processes with their number of symbols."""
    return un.sector_list(un.universe_clean(_t(spark, root, "universe")))


def sector_members(spark: SparkSession, root: str, sector: str = "Health_Care") -> DataFrame:
    """Symbols of one normalized sector."""
    return un.sector_members(un.universe_clean(_t(spark, root, "universe")), sector)


# Payloads
def parse_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of valid fundamentals responses."""
    return pl.parse_fundamentals(_t(spark, root, "fundamental_payloads"))


def fundamental_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Unusable fundamentals responses with a reason."""
    return pl.fundamental_rejects(_t(spark, root, "fundamental_payloads"))


def parse_candles(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per valid price-history response and trading date."""
    return pl.parse_candles(_t(spark, root, "candle_payloads"))


def candle_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Price-history responses without usable candles, with a reason."""
    return pl.candle_rejects(_t(spark, root, "candle_payloads"))


def daily_closes(spark: SparkSession, root: str) -> DataFrame:
    """One close per symbol and date, the latest response winning."""
    return cl.daily_closes(pl.candle_rows(_t(spark, root, "candle_payloads")))


def candle_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Trading days whose close was restated between responses."""
    return cl.candle_revisions(pl.candle_rows(_t(spark, root, "candle_payloads")))


# Fundamentals
def refresh_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Store the fundamentals snapshot (latest valid response per listed symbol) and quarantine invalid responses."""
    run = new_run_dir(spark, "refresh_fundamentals")
    return rf.store_fundamentals(_t(spark, root, "universe"), _t(spark, root, "fundamental_payloads"), run)


def fundamentals_history(spark: SparkSession, root: str) -> DataFrame:
    """Fundamentals as validity periods per listed symbol."""
    parsed = pl.parse_fundamentals(_t(spark, root, "fundamental_payloads"))
    return fd.fundamentals_history(parsed, un.universe_clean(_t(spark, root, "universe")))


def fundamentals_at_close(spark: SparkSession, root: str) -> DataFrame:
    """Every stored close beside the fundamentals known on that trading day."""
    return fd.fundamentals_at_close(_closes(spark, root), pl.parse_fundamentals(_t(spark, root, "fundamental_payloads")))


def fundamentals_as_of(spark: SparkSession, root: str, as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """The fundamentals snapshot as it stood at ``as_of``, a UTC date-time in ISO form."""
    parsed = pl.parse_fundamentals(_t(spark, root, "fundamental_payloads"))
    instant = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    return fd.latest_fundamentals(parsed, un.universe_clean(_t(spark, root, "universe")), F.lit(instant))


def eligible_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Symbols usable for size and value sorting."""
    return fd.eligible_fundamentals(_snapshot(spark, root))


def value_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Growth, neutral and value groups by book-to-market rank."""
    return pf.value_buckets(eligible_fundamentals(spark, root))


def size_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Small and big groups by market-cap rank."""
    return pf.size_buckets(eligible_fundamentals(spark, root))


def six_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """The six size-by-value portfolios."""
    eligible = eligible_fundamentals(spark, root)
    return pf.six_portfolios(pf.size_buckets(eligible), pf.value_buckets(eligible))


# Prices
def refresh_sector_prices(spark: SparkSession, root: str) -> DataFrame:
    """Store the closes of listed symbols that pass the missing-close rule and quarantine rejected responses."""
    run = new_run_dir(spark, "refresh_sector_prices")
    return rf.store_sector_prices(_t(spark, root, "universe"), _t(spark, root, "candle_payloads"), run)


def sparse_symbol_report(spark: SparkSession, root: str) -> DataFrame:
    """Each candidate symbol's gaps on its sector calendar and whether it is kept."""
    clean = un.universe_clean(_t(spark, root, "universe"))
    return cl.symbol_coverage(cl.sector_candidates(rf.stored_closes(_t(spark, root, "candle_payloads")), clean))


def backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges to request again: every gap in a listed symbol's closes."""
    clean = un.universe_clean(_t(spark, root, "universe"))
    return cl.calendar_gaps(cl.sector_candidates(rf.stored_closes(_t(spark, root, "candle_payloads")), clean), clean)


def adjusted_returns(spark: SparkSession, root: str) -> DataFrame:
    """Store closes adjusted for dividends, with total returns."""
    adjusted = materialize(_adjusted_returns(materialize(_closes(spark, root)), _t(spark, root, "corporate_actions")))
    write_sector_partitions(adjusted, f"{new_run_dir(spark, 'adjusted_returns')}/prices")
    return adjusted


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each stored symbol's last known close."""
    return cl.latest_prices(_closes(spark, root))


def latest_date(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored trading date and its New York midnight in epoch milliseconds."""
    return cl.latest_date(_closes(spark, root))


def long_to_wide(spark: SparkSession, root: str) -> DataFrame:
    """Stored closes as wide sector tables, stacked: one row per sector and date."""
    return _long_to_wide(materialize(_closes(spark, root)))


def export_wide_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write one wide table per sector and return the catalogue of its ticker columns."""
    return _export_wide_tables(materialize(_closes(spark, root)), new_run_dir(spark, "export_wide_tables"))


def wide_to_long(spark: SparkSession, root: str) -> DataFrame:
    """Legacy wide sector tables back to the long close panel, NULL cells included."""
    return _wide_to_long(wide_sector_tables(materialize(_closes(spark, root))))


def refresh_market_data(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a fresh run folder; returns the manifest of written parts."""
    return rf.refresh_market_data(
        spark,
        _t(spark, root, "universe"),
        _t(spark, root, "fundamental_payloads"),
        _t(spark, root, "candle_payloads"),
        new_run_dir(spark, "refresh_market_data"),
    )


def refresh_one_sector(spark: SparkSession, root: str, sector: str = "Health_Care") -> DataFrame:
    """Refresh one sector's stored closes in a fresh run folder."""
    return rf.refresh_one_sector(
        spark,
        _t(spark, root, "universe"),
        _t(spark, root, "candle_payloads"),
        sector,
        new_run_dir(spark, "refresh_one_sector"),
    )


def refresh_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-sector counts of what a refresh saw, kept and rejected."""
    return mon.refresh_quality_report(
        _t(spark, root, "universe"), _t(spark, root, "fundamental_payloads"), _t(spark, root, "candle_payloads")
    )


def price_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed candle responses batch by batch into a stored close table."""
    return _price_history_upsert(
        spark, _t(spark, root, "candle_payloads"), new_run_dir(spark, "price_history_upsert")
    )


# Index levels and bill rates
def read_index_levels(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes of the three market component indices."""
    return _read_index_levels(_t(spark, root, "index_levels"))


def read_tbill(spark: SparkSession, root: str) -> DataFrame:
    """The 52-week bank discount rate series."""
    return _read_tbill(_t(spark, root, "tbill_rates"))


def daily_risk_free(spark: SparkSession, root: str) -> DataFrame:
    """Daily risk-free return over the 250 latest bill rates."""
    return _daily_risk_free(_read_tbill(_t(spark, root, "tbill_rates")))


def market_level(spark: SparkSession, root: str) -> DataFrame:
    """Market level: sum of the three component index closes per date."""
    return _market_level(_read_index_levels(_t(spark, root, "index_levels")))


# Analysis
def analysis(spark: SparkSession, root: str, **params) -> FactorAnalysis:
    """All analysis stages over the landed tables under ``root``."""
    universe = _t(spark, root, "universe")
    start, end = params.get("start"), params.get("end")
    return FactorAnalysis(
        materialize(rf.refresh_fundamentals(universe, _t(spark, root, "fundamental_payloads"))),
        materialize(rf.refresh_sector_prices(universe, _t(spark, root, "candle_payloads"), start, end)),
        _t(spark, root, "index_levels"),
        _t(spark, root, "tbill_rates"),
        **params,
    )


def portfolio_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price-weighted level of each of the six portfolios per date (one share of each priced member)."""
    return analysis(spark, root).portfolio_prices


def aligned_panel(spark: SparkSession, root: str) -> DataFrame:
    """Stocks, portfolios, indices and the market on one common calendar, NULL where a series has no value."""
    return analysis(spark, root).aligned_panel


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each series' last known value carried forward over gaps."""
    return analysis(spark, root).forward_filled


def simple_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily simple returns of every series on forward-filled values, the panel's first date removed."""
    return analysis(spark, root).returns


def annualized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Annualized volatility of each series' daily returns."""
    return analysis(spark, root).volatility


def exponential_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Each series' annualized volatility on every date, recent returns weighing most."""
    return pn.exponential_volatility(analysis(spark, root).returns)


def volatility_screen(spark: SparkSession, root: str) -> DataFrame:
    """Stocks whose annualized volatility is below 0.2 (off in the analysis by default)."""
    return pn.volatility_screen(analysis(spark, root).volatility)


def factor_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily market excess, SMB and HML factor returns before gap filling."""
    return analysis(spark, root).factor_returns


def interpolate_linear(spark: SparkSession, root: str) -> DataFrame:
    """The regression panel: returns and factors with gaps filled linearly by row position."""
    return analysis(spark, root).regression_panel


def complete_dates(spark: SparkSession, root: str) -> DataFrame:
    """The common regression sample: dates on which every series and factor has a value."""
    return analysis(spark, root).sample_dates


def factor_regression(spark: SparkSession, root: str) -> DataFrame:
    """Three-factor OLS fit of every stock over the common sample (raw returns)."""
    return analysis(spark, root).fits


def excess_return_fits(spark: SparkSession, root: str) -> DataFrame:
    """Three-factor OLS fit of every stock on returns in excess of the risk-free rate."""
    return analysis(spark, root, excess=True).fits


def alpha_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Standard errors of every stock's alpha and betas, from refits without a twentieth of the sample."""
    a = analysis(spark, root)
    return rg.alpha_confidence(a.regression_input, a.sample_dates, a.fits)


def factor_premia(spark: SparkSession, root: str) -> DataFrame:
    """What stocks earned per day and unit of each exposure, with its significance."""
    a = analysis(spark, root)
    return rg.factor_premia(a.regression_input, a.fits)


def residuals(spark: SparkSession, root: str) -> DataFrame:
    """Per ok fit and sample date, the fitted return and the part the model does not explain."""
    a = analysis(spark, root)
    return rg.residuals(a.regression_input, a.fits)


def return_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's daily return split into alpha, factor contributions and residual."""
    a = analysis(spark, root)
    return rg.return_attribution(a.regression_input, a.fits)


def rolling_factor_betas(spark: SparkSession, root: str) -> DataFrame:
    """Three-factor fits over a trailing window of 60 sample dates, per stock and date."""
    return rg.rolling_factor_betas(analysis(spark, root).regression_input)


def factor_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise correlations of the three factors over the regression sample."""
    a = analysis(spark, root)
    return rg.factor_correlation(rg.factor_matrix(a.regression_panel, a.sample_dates))


def sector_fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean exposures and fit quality of the ok fits per sector."""
    a = analysis(spark, root)
    return rg.sector_fit_summary(a.fits, un.universe_clean(_t(spark, root, "universe")))


def fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, best R-squared, best alpha, mean and standard deviation of alpha over ok fits."""
    return analysis(spark, root).fit_summary


def alpha_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Fits whose alpha lies six or more standard deviations from the mean; dropped from scoring."""
    return analysis(spark, root).alpha_outliers


def objective_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scored report: every remaining fit with its distance from the best R-squared and alpha."""
    return analysis(spark, root).objective_scores


def shortlist(spark: SparkSession, root: str) -> DataFrame:
    """The ten lowest objectives."""
    return analysis(spark, root).shortlist


def sector_neutral_shortlist(spark: SparkSession, root: str, n: int = 10, max_per_sector: int = 2) -> DataFrame:
    """The lowest objectives with at most two stocks of one sector."""
    clean = un.universe_clean(_t(spark, root, "universe"))
    return _sector_neutral_shortlist(analysis(spark, root).objective_scores, clean, n, max_per_sector)


def budget_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Whole shares at the latest close for an equal split of 10,000 over the shortlist."""
    return analysis(spark, root).allocation


def portfolio_cost(spark: SparkSession, root: str) -> DataFrame:
    """Number of picks and total cost of the allocation."""
    return analysis(spark, root).cost


def minimum_variance_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the fitted stocks whose portfolio varies least, without short sales."""
    a = analysis(spark, root)
    stocks = materialize(low_risk.specific_variances(a.regression_input, a.fits))
    return low_risk.minimum_variance_portfolio(stocks, rg.factor_matrix(a.regression_panel, a.sample_dates))


def factor_analysis(spark: SparkSession, root: str, start=None, end=None, location: str | None = None, **params) -> DataFrame:
    """Whole run: refresh into ``location``, analyse the stored tables, write the reports.

    ``start``/``end`` bound prices, index levels and bill rates alike; other
    keyword parameters go to ``FactorAnalysis`` (budget, picks, percent, ...).
    Without ``location`` a fresh run folder is used. Returns the allocation.
    """
    run = location or new_run_dir(spark, "factor_analysis")
    universe = _t(spark, root, "universe")
    rf.refresh_market_data(
        spark, universe, _t(spark, root, "fundamental_payloads"), _t(spark, root, "candle_payloads"), run,
        start=start, end=end,
    )
    return _analyze_stored_tables(
        spark, run, _t(spark, root, "index_levels"), _t(spark, root, "tbill_rates"), start=start, end=end, **params
    )


def analyze_stored_tables(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Refresh a store from what had landed before ``cutoff``, then analyse the store alone.

    ``cutoff`` defaults to midnight UTC of the latest day on which fundamentals were fetched.
    """
    fundamentals = _t(spark, root, "fundamental_payloads")
    if cutoff is None:
        day = fundamentals.agg(F.max(utc_date("fetched_at"))).first()[0] or dt.date.max
        cutoff = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    landed = F.col("landed_at") < F.lit(cutoff)
    run = new_run_dir(spark, "analyze_stored_tables")
    rf.refresh_market_data(spark, _t(spark, root, "universe"), fundamentals.where(landed), _t(spark, root, "candle_payloads").where(landed), run)
    return _analyze_stored_tables(spark, run, _t(spark, root, "index_levels"), _t(spark, root, "tbill_rates"))


def as_of_allocations(spark: SparkSession, root: str) -> DataFrame:
    """Back-test: the allocation as of each refresh date from data known before it."""
    return _as_of_allocations(
        spark,
        _t(spark, root, "universe"),
        _t(spark, root, "fundamental_payloads"),
        _t(spark, root, "candle_payloads"),
        _t(spark, root, "index_levels"),
        _t(spark, root, "tbill_rates"),
    )


def _backtest(spark: SparkSession, root: str) -> FactorAnalysis:
    return _as_of_analysis(
        spark,
        _t(spark, root, "universe"),
        _t(spark, root, "fundamental_payloads"),
        _t(spark, root, "candle_payloads"),
        _t(spark, root, "index_levels"),
        _t(spark, root, "tbill_rates"),
    )


def beta_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per stock and back-test run date: its exposures and their change since the previous run."""
    return _beta_drift(_backtest(spark, root))


def portfolio_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per back-test run date: how many of the previous run's picks it replaces."""
    return pe.portfolio_turnover(materialize(as_of_allocations(spark, root)))


def backtest_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per back-test run date: the return of its shares until the next run, beside the market's."""
    allocations = materialize(as_of_allocations(spark, root))
    return pe.backtest_performance(allocations, rf.stored_closes(_t(spark, root, "candle_payloads")), market_level(spark, root))


def alpha_forecast_check(spark: SparkSession, root: str) -> DataFrame:
    """Per back-test run date: whether stocks with a high alpha then earned more."""
    run = _backtest(spark, root)
    closes = rf.stored_closes(_t(spark, root, "candle_payloads"))
    return pe.alpha_forecast_check(run.objective_scores, materialize(run_allocations(run)), closes)


# Monitoring
def approximate_breakpoints(spark: SparkSession, root: str) -> DataFrame:
    """Approximate decile breakpoints of book-to-market and market cap."""
    return mon.approximate_breakpoints(eligible_fundamentals(spark, root))


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the vendor's responses that appear, vanish or change type from day to day."""
    return mon.payload_schema_drift(_t(spark, root, "fundamental_payloads"), _t(spark, root, "candle_payloads"))


def approximate_fetched_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and UTC day: responses and approximate distinct symbols requested."""
    return mon.approximate_fetched_symbols(
        _t(spark, root, "fundamental_payloads"), _t(spark, root, "candle_payloads")
    )


def approximate_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per date: approximate 5%, 50% and 95% quantiles of stock returns."""
    return mon.approximate_return_quantiles(analysis(spark, root).returns)


# Streaming
def candle_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream candle responses into the stored close table; returns the final table."""
    return st.candle_stream_ingest(spark, root, new_run_dir(spark, "candle_stream_ingest"))


def fundamentals_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream fundamentals responses into the per-symbol latest table."""
    return st.fundamentals_stream_upsert(spark, root, new_run_dir(spark, "fundamentals_stream_upsert"))


def payload_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stream both feeds and append each unusable response once to quarantine."""
    return st.payload_stream_quarantine(spark, root, new_run_dir(spark, "payload_stream_quarantine"))


def streaming_latest_close(spark: SparkSession, root: str) -> DataFrame:
    """Live latest known close per symbol maintained from the candle stream."""
    return st.streaming_latest_close(spark, root, new_run_dir(spark, "streaming_latest_close"))


def landing_delay_windows(spark: SparkSession, root: str) -> DataFrame:
    """Responses and landing delays per hour of fetch time, from both streams."""
    return st.landing_delay_windows(spark, root, new_run_dir(spark, "landing_delay_windows"))


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of responses of both feeds and the silence after each, from both streams."""
    return st.feed_outages(spark, root, new_run_dir(spark, "feed_outages"))
