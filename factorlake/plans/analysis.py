"""The factor analysis: stored fundamentals and closes to fits, scores and an allocation.

Each stage is a lazily built DataFrame, computed on first use. The stages that
feed several later ones (the return panel, the interpolated regression panel,
the common sample and the fits) are checkpointed, so the plan stays small and a
lost executor recomputes from the checkpoint.

Order matters in three places and is kept: portfolios are priced before gaps
are filled, factors are formed before interpolation, and the score maxima are
taken before outliers are removed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.operators import factors as fx
from factorlake.operators import panel as pn
from factorlake.operators import portfolios as pf
from factorlake.operators import regression as rg
from factorlake.operators import selection as sel
from factorlake.operators.closes import latest_prices
from factorlake.operators.fundamentals import eligible_fundamentals
from factorlake.plans.refresh import stored_tables
from factorlake.session import materialize
from factorlake.sources.sinks import write_report
from factorlake.sources.tables import MARKET_INDEX_NAMES, read_index_levels, read_tbill


class EmptyPortfolioError(ValueError):
    """Raised when one of the six portfolios has no priced member."""


def aligned_panel(
    prices: DataFrame, portfolio_levels: DataFrame, index_closes: DataFrame, market: DataFrame, by=()
) -> DataFrame:
    """Stocks, portfolios, indices and the market on one calendar: kind, series, date, value."""
    by = list(by)

    def part(df: DataFrame, kind: str, series, value: str) -> DataFrame:
        return df.select(*by, F.lit(kind).alias("kind"), series.alias("series"), "date", F.col(value).alias("value"))

    rows = (
        part(prices, "stock", F.col("symbol"), "close")
        .unionByName(part(portfolio_levels, "portfolio", F.col("portfolio"), "price"))
        .unionByName(part(index_closes, "index", F.col("index_name"), "close"))
        .unionByName(part(market, "market", F.lit("market"), "market"))
    )
    rows = materialize(rows)
    return pn.densify(rows, rows.select(*by, "date"), by=by)


class FactorAnalysis:
    """All stages of one analysis run over given inputs and parameters.

    ``fundamentals`` has the stored snapshot's columns (symbol, market_cap,
    book_to_market, ...), ``prices`` the stored closes (sector, symbol, date,
    close), ``index_levels`` and ``tbill_rates`` the landed tables.
    ``start``/``end`` bound index levels and bill rates; bound the prices when
    building them so their calendars form inside the window.

    ``by`` runs many analyses in one plan: ``fundamentals`` and ``prices``
    then carry the group keys, and ``windows`` (the keys plus ``_start`` and
    ``_end`` dates, one row per group) bounds each group's index levels and
    bill rates. Every stage then has the keys in front of its own columns.
    """

    def __init__(
        self,
        fundamentals: DataFrame,
        prices: DataFrame,
        index_levels: DataFrame,
        tbill_rates: DataFrame,
        *,
        start=None,
        end=None,
        index_names=MARKET_INDEX_NAMES,
        tbill_column: str = "wk52_bank_discount",
        tbill_rows: int = 250,
        percent: bool = False,
        excess: bool = False,
        max_vol: float | None = None,
        budget: float = sel.BUDGET,
        picks: int = sel.PICKS,
        z: float = sel.OUTLIER_Z,
        w_fit: float = sel.W_FIT,
        w_alpha: float = sel.W_ALPHA,
        by=(),
        windows: DataFrame | None = None,
    ):
        self.fundamentals = fundamentals
        self.prices = prices
        self.index_levels = index_levels
        self.tbill_rates = tbill_rates
        self.start, self.end = start, end
        self.index_names = tuple(index_names)
        self.tbill_column = tbill_column
        self.tbill_rows = tbill_rows
        self.percent = percent
        self.excess = excess
        self.max_vol = max_vol
        self.budget, self.picks = budget, picks
        self.z, self.w_fit, self.w_alpha = z, w_fit, w_alpha
        self.by = list(by)
        self.windows = windows
        self._keys = [*self.by, *pn.SERIES_KEYS]

    def _in_windows(self, df: DataFrame) -> DataFrame:
        """Attach each group's rows of ``df`` that fall in its [_start, _end) window."""
        if self.windows is None:
            return df
        w = F.broadcast(self.windows)
        inside = (F.col("date") >= F.col("_start")) & (F.col("date") < F.col("_end"))
        return df.join(w, inside).drop("_start", "_end")

    # Portfolios
    @cached_property
    def eligible(self) -> DataFrame:
        return eligible_fundamentals(self.fundamentals, by=self.by)

    @cached_property
    def value_buckets(self) -> DataFrame:
        return pf.value_buckets(self.eligible, by=self.by)

    @cached_property
    def size_buckets(self) -> DataFrame:
        return pf.size_buckets(self.eligible, by=self.by)

    @cached_property
    def six_portfolios(self) -> DataFrame:
        return pf.six_portfolios(self.size_buckets, self.value_buckets, self.by)

    @cached_property
    def portfolio_prices(self) -> DataFrame:
        return pf.portfolio_prices(self.prices, self.six_portfolios, self.by)

    def check_portfolios(self) -> None:
        empty = pf.empty_portfolios(self.six_portfolios, self.prices)
        if empty:
            raise EmptyPortfolioError("portfolios without priced members: " + ", ".join(empty))

    # Market
    @cached_property
    def index_closes(self) -> DataFrame:
        closes = read_index_levels(self.index_levels, self.index_names, self.start, self.end)
        return self._in_windows(closes)

    @cached_property
    def market_level(self) -> DataFrame:
        return fx.market_level(self.index_closes, self.index_names, self.by)

    # Panel and returns
    @cached_property
    def aligned_panel(self) -> DataFrame:
        return aligned_panel(self.prices, self.portfolio_prices, self.index_closes, self.market_level, self.by)

    @cached_property
    def forward_filled(self) -> DataFrame:
        return pn.forward_fill(self.aligned_panel, self._keys)

    @cached_property
    def returns(self) -> DataFrame:
        return materialize(pn.simple_returns(self.forward_filled, self._keys))

    @cached_property
    def volatility(self) -> DataFrame:
        return pn.annualized_volatility(self.returns, by=self.by)

    @cached_property
    def screened_returns(self) -> DataFrame:
        if self.max_vol is None:
            return self.returns
        keep = pn.volatility_screen(self.volatility, self.max_vol, self.by).select(
            *self.by, F.col("symbol").alias("series")
        )
        stocks = self.returns.where(F.col("kind") == "stock").join(keep, [*self.by, "series"], "left_semi")
        return self.returns.where(F.col("kind") != "stock").unionByName(stocks)

    # Factors
    @cached_property
    def risk_free(self) -> DataFrame:
        bills = read_tbill(self.tbill_rates, self.tbill_column, self.start, self.end)
        return fx.daily_risk_free(self._in_windows(bills), self.tbill_rows, self.percent, by=self.by)

    @cached_property
    def factor_returns(self) -> DataFrame:
        return fx.factor_returns(self.returns, self.risk_free, self.by)

    @cached_property
    def regression_panel(self) -> DataFrame:
        rows = self.screened_returns.select(*self._keys, "date", F.col("ret").alias("value"))
        rows = rows.unionByName(fx.factor_series(self.factor_returns, self.by))
        dense = pn.densify(rows, self.factor_returns.select(*self.by, "date"), by=self.by)
        return materialize(pn.interpolate_linear(dense, self._keys))

    @cached_property
    def sample_dates(self) -> DataFrame:
        return materialize(pn.complete_dates(self.regression_panel, self.by))

    # Fits
    @cached_property
    def regression_input(self) -> DataFrame:
        return rg.regression_input(self.regression_panel, self.sample_dates, self.excess, self.by)

    @cached_property
    def fits(self) -> DataFrame:
        return materialize(rg.factor_regression(self.regression_panel, self.sample_dates, self.excess, self.by))

    @cached_property
    def fit_summary(self) -> DataFrame:
        return sel.fit_summary(self.fits, self.by)

    @cached_property
    def alpha_outliers(self) -> DataFrame:
        return sel.alpha_outliers(self.fits, self.fit_summary, self.z, self.by)

    @cached_property
    def objective_scores(self) -> DataFrame:
        return sel.objective_scores(self.fits, self.fit_summary, self.z, self.w_fit, self.w_alpha, self.by)

    @cached_property
    def shortlist(self) -> DataFrame:
        return sel.shortlist(self.objective_scores, self.picks, self.by)

    @cached_property
    def latest_prices(self) -> DataFrame:
        return latest_prices(self.prices, self.by)

    @cached_property
    def allocation(self) -> DataFrame:
        return sel.budget_allocation(self.shortlist, self.latest_prices, self.budget, self.picks, self.by)

    @cached_property
    def cost(self) -> DataFrame:
        return sel.portfolio_cost(self.allocation)

    def complete_groups(self) -> DataFrame:
        """Group keys whose six portfolios all have priced members (keyed runs only)."""
        return pf.fully_priced_groups(self.six_portfolios, self.prices, self.by)

    def run(self, report_location: str | None = None) -> DataFrame:
        """Check the portfolios, optionally write the reports, and return the allocation.

        Raises ``EmptyPortfolioError`` naming every portfolio without a priced
        member, since its level, and so SMB or HML, would be undefined.
        """
        self.check_portfolios()
        if report_location is None:
            return self.allocation
        base = report_location.rstrip("/")
        allocation = materialize(self.allocation)
        write_report(self.objective_scores, f"{base}/scores")
        write_report(allocation, f"{base}/allocation")
        write_report(sel.portfolio_cost(allocation), f"{base}/cost")
        return allocation


def analyze_stored_tables(
    spark: SparkSession, location: str, index_levels: DataFrame, tbill_rates: DataFrame, **params
) -> DataFrame:
    """Analyse the tables that a refresh stored under ``location``, without reading any response.

    Writes the scored report, the allocation and its cost to ``location/reports``
    and returns the allocation. ``params`` go to ``FactorAnalysis``.
    """
    fundamentals, prices = stored_tables(spark, location)
    run = FactorAnalysis(fundamentals, prices, index_levels, tbill_rates, **params)
    return run.run(report_location=f"{location.rstrip('/')}/reports")
