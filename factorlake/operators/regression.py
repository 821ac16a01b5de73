"""Per-stock three-factor least squares as grouped aggregates.

Each fit needs only the first and second moments of (y, mkt_excess, smb,
hml), so every stock is fitted by one ``groupBy(symbol)`` of built-in
aggregates (map-side combined) followed by a closed-form 3 x 3 solve in column
expressions. No per-series Python and no model objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


FACTORS = ("mkt_excess", "smb", "hml")
FIT_COLUMNS = ("alpha", "beta_market", "beta_smb", "beta_hml", "rsquared")

# Below this ratio of det(C) to the product of its diagonal the factors are
# treated as collinear.
SINGULAR_TOLERANCE = 1e-12
MIN_ROWS = 4


def factor_matrix(panel: DataFrame, dates: DataFrame, by=()) -> DataFrame:
    """Wide factor values per sample date: date, rf, mkt_excess, smb, hml."""
    by = list(by)
    f = panel.where(F.col("kind") == "factor").join(F.broadcast(dates), [*by, "date"], "left_semi")
    return f.groupBy(*by, "date").agg(
        *[F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in ("rf", *FACTORS)]
    )


def stocks_with_values(panel: DataFrame, by=()) -> DataFrame:
    """Stock series with at least one non-NULL value: symbol."""
    return (
        panel.where((F.col("kind") == "stock") & F.col("value").isNotNull())
        .select(*by, F.col("series").alias("symbol"))
        .distinct()
    )


def regression_input(panel: DataFrame, dates: DataFrame, excess: bool = False, by=()) -> DataFrame:
    """Per stock and sample date: symbol, date, y, mkt_excess, smb, hml.

    With ``excess`` y is the stock's value minus the factor series rf. The
    factor matrix has one row per sample date; Spark chooses the join from its size.
    """
    by = list(by)
    x = factor_matrix(panel, dates, by)
    y = panel.where(F.col("kind") == "stock").join(F.broadcast(dates), [*by, "date"], "left_semi")
    joined = y.join(x, [*by, "date"])
    target = F.col("value") - F.col("rf") if excess else F.col("value")
    return joined.select(
        *by, F.col("series").alias("symbol"), "date", target.alias("y"), *FACTORS
    )


def _moment_aggregates():
    x1, x2, x3 = FACTORS
    return [
        F.count("y").alias("n_obs"),
        F.avg("y").alias("my"),
        F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(x3).alias("m3"),
        F.var_pop(x1).alias("c11"), F.var_pop(x2).alias("c22"), F.var_pop(x3).alias("c33"),
        F.covar_pop(x1, x2).alias("c12"), F.covar_pop(x1, x3).alias("c13"), F.covar_pop(x2, x3).alias("c23"),
        F.covar_pop(x1, "y").alias("g1"), F.covar_pop(x2, "y").alias("g2"), F.covar_pop(x3, "y").alias("g3"),
        F.var_pop("y").alias("vy"),
    ]


def _solve(n: Column, c, g, means, my: Column, vy: Column) -> list[Column]:
    """Closed-form OLS from moments: beta = C^-1 g, alpha = mean(y) - beta . mean(x)."""
    c11, c22, c33, c12, c13, c23 = c
    a11 = c22 * c33 - c23 * c23
    a12 = c13 * c23 - c12 * c33
    a13 = c12 * c23 - c13 * c22
    a22 = c11 * c33 - c13 * c13
    a23 = c12 * c13 - c11 * c23
    a33 = c11 * c22 - c12 * c12
    det = c11 * a11 + c12 * a12 + c13 * a13
    g1, g2, g3 = g
    b1 = (a11 * g1 + a12 * g2 + a13 * g3) / det
    b2 = (a12 * g1 + a22 * g2 + a23 * g3) / det
    b3 = (a13 * g1 + a23 * g2 + a33 * g3) / det
    m1, m2, m3 = means
    alpha = my - (b1 * m1 + b2 * m2 + b3 * m3)
    r2 = F.try_divide(b1 * g1 + b2 * g2 + b3 * g3, F.when(vy > 0, vy))
    too_few = F.coalesce(n, F.lit(0)) < F.lit(MIN_ROWS)
    singular = (det <= F.lit(SINGULAR_TOLERANCE) * c11 * c22 * c33) | (c11 <= 0) | (c22 <= 0) | (c33 <= 0)
    status = F.when(too_few, F.lit("too_few_rows")).when(singular, F.lit("singular")).otherwise(F.lit("ok"))
    ok = status == F.lit("ok")
    return [
        F.when(ok, alpha).alias("alpha"),
        F.when(ok, b1).alias("beta_market"),
        F.when(ok, b2).alias("beta_smb"),
        F.when(ok, b3).alias("beta_hml"),
        F.when(ok, r2).alias("rsquared"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n_obs"),
        status.alias("status"),
    ]


def _solve_named(df: DataFrame, keys: list) -> DataFrame:
    cols = _solve(
        F.col("n_obs"),
        [F.col(k) for k in ("c11", "c22", "c33", "c12", "c13", "c23")],
        [F.col(k) for k in ("g1", "g2", "g3")],
        [F.col(k) for k in ("m1", "m2", "m3")],
        F.col("my"),
        F.col("vy"),
    )
    return df.select(*keys, *cols)


def factor_regression(panel: DataFrame, dates: DataFrame, excess: bool = False, by=()) -> DataFrame:
    """OLS with intercept of each stock's series on mkt_excess, smb and hml over ``dates``.

    ``panel`` is the interpolated long panel and ``dates`` the common sample.
    Output: symbol, alpha, beta_market, beta_smb, beta_hml, rsquared, n_obs,
    status ('ok', 'too_few_rows' or 'singular'; the numbers are NULL unless ok).
    """
    by = list(by)
    data = regression_input(panel, dates, excess, by)
    moments = data.groupBy(*by, "symbol").agg(*_moment_aggregates())
    stocks = stocks_with_values(panel, by)
    return _solve_named(stocks.join(moments, [*by, "symbol"], "left"), [*by, "symbol"])


def residuals(data: DataFrame, fits: DataFrame) -> DataFrame:
    """Per ok fit and sample date: symbol, date, fitted, residual = y - fitted."""
    ok = fits.where(F.col("status") == "ok").select("symbol", *FIT_COLUMNS[:4])
    joined = data.join(ok, "symbol")
    fitted = (
        F.col("alpha")
        + F.col("beta_market") * F.col("mkt_excess")
        + F.col("beta_smb") * F.col("smb")
        + F.col("beta_hml") * F.col("hml")
    )
    return joined.select("symbol", "date", fitted.alias("fitted"), (F.col("y") - fitted).alias("residual"))


# Variances from running sums below this share of the mean square are rounding
# noise of a constant series.
VARIANCE_NOISE = 1e-12


def _noise_free_variance(var: Column, mean_square: Column) -> Column:
    return F.when(var > F.lit(VARIANCE_NOISE) * mean_square, var).otherwise(F.lit(0.0))


def return_attribution(data: DataFrame, fits: DataFrame) -> DataFrame:
    """Split each ok fit's daily return into alpha, factor contributions and residual.

    Per stock and sample date: symbol, date, ret (the fitted y), alpha,
    market = beta_market x mkt_excess, size = beta_smb x smb, value =
    beta_hml x hml, residual; the five parts sum to ret.
    """
    ok = fits.where(F.col("status") == "ok").select("symbol", *FIT_COLUMNS[:4])
    joined = data.join(ok, "symbol")
    market = F.col("beta_market") * F.col("mkt_excess")
    size = F.col("beta_smb") * F.col("smb")
    value = F.col("beta_hml") * F.col("hml")
    residual = F.col("y") - F.col("alpha") - market - size - value
    return joined.select(
        "symbol", "date", F.col("y").alias("ret"), "alpha",
        market.alias("market"), size.alias("size"), value.alias("value"), residual.alias("residual"),
    )


def _sum_terms() -> dict[str, Column]:
    """What to add up over rows so that a fit follows from the sums."""
    x1, x2, x3 = FACTORS
    return {
        "n": F.lit(1.0), "sy": F.col("y"), "s1": F.col(x1), "s2": F.col(x2), "s3": F.col(x3),
        "s11": F.col(x1) * F.col(x1), "s22": F.col(x2) * F.col(x2), "s33": F.col(x3) * F.col(x3),
        "s12": F.col(x1) * F.col(x2), "s13": F.col(x1) * F.col(x3), "s23": F.col(x2) * F.col(x3),
        "s1y": F.col(x1) * F.col("y"), "s2y": F.col(x2) * F.col("y"), "s3y": F.col(x3) * F.col("y"),
        "syy": F.col("y") * F.col("y"),
    }


def _fits_of_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """One fit for each row of sums."""
    n = F.col("n")

    def mean(k):
        return F.col(k) / n

    def cov(kab, ka, kb):
        return F.col(kab) / n - mean(ka) * mean(kb)

    moments = sums.select(
        *keys,
        n.cast("bigint").alias("n_obs"), mean("sy").alias("my"),
        mean("s1").alias("m1"), mean("s2").alias("m2"), mean("s3").alias("m3"),
        _noise_free_variance(cov("s11", "s1", "s1"), mean("s11")).alias("c11"),
        _noise_free_variance(cov("s22", "s2", "s2"), mean("s22")).alias("c22"),
        _noise_free_variance(cov("s33", "s3", "s3"), mean("s33")).alias("c33"),
        cov("s12", "s1", "s2").alias("c12"), cov("s13", "s1", "s3").alias("c13"), cov("s23", "s2", "s3").alias("c23"),
        cov("s1y", "s1", "sy").alias("g1"), cov("s2y", "s2", "sy").alias("g2"), cov("s3y", "s3", "sy").alias("g3"),
        _noise_free_variance(cov("syy", "sy", "sy"), mean("syy")).alias("vy"),
    )
    return _solve_named(moments, keys)


def rolling_factor_betas(data: DataFrame, window: int = 60) -> DataFrame:
    """Trailing-window fits: per stock and date t with window - 1 earlier sample dates.

    The window holds the ``window`` latest sample dates ending at t. Window
    sums are running sums (a growing frame, one pass per symbol) minus the
    same running sums ``window`` rows earlier, so each row costs a constant
    amount of work whatever the window length. Moments follow from the sums.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    terms = _sum_terms()
    cum = data.select(
        "symbol", "date", *[F.sum(expr).over(running).alias(f"_c_{k}") for k, expr in terms.items()]
    )
    sums = cum.select(
        "symbol", "date",
        F.row_number().over(by_date).alias("_row"),
        *[
            (F.col(f"_c_{k}") - F.coalesce(F.lag(f"_c_{k}", window).over(by_date), F.lit(0.0))).alias(k)
            for k in terms
        ],
    ).where(F.col("_row") >= F.lit(window))
    return _fits_of_sums(sums, ["symbol", "date"]).select("symbol", "date", *FIT_COLUMNS, "status")


def leave_out_fits(data: DataFrame, dates: DataFrame, blocks: int) -> DataFrame:
    """Fits of every stock without one part of the sample: symbol, block (left out), the fit's columns.

    The sample dates in order form ``blocks`` parts of nearly equal size. Sums are made
    once for each stock and part; a refit subtracts one part's sums from the stock's
    total, so no row of data is read or repeated for it.
    """
    everything = Window.partitionBy(F.lit(0))  # one row for each trading day
    place = F.row_number().over(everything.orderBy("date")) - 1
    size = F.count("*").over(everything)
    numbered = dates.select("date", F.floor(F.lit(blocks) * place / size).cast("int").alias("block"))
    terms = _sum_terms()
    sums = data.join(F.broadcast(numbered), "date").groupBy("symbol", "block").agg(*[F.sum(expr).alias(k) for k, expr in terms.items()])
    stock = Window.partitionBy("symbol")
    return _fits_of_sums(sums.select("symbol", "block", *[(F.sum(k).over(stock) - F.col(k)).alias(k) for k in terms]), ["symbol", "block"])


def alpha_confidence(data: DataFrame, dates: DataFrame, fits: DataFrame, blocks: int = 20) -> DataFrame:
    """Standard errors of each ok fit, from refits that leave out one of ``blocks`` parts of the sample (a jackknife).

    Output: symbol, alpha, alpha_error, alpha_t (alpha in errors) and the betas' errors.
    Errors are NULL if there are fewer dates than parts or a refit fails.
    """
    def error(name: str) -> Column:
        whole = F.count(F.when(F.col("status") == "ok", 1)) == blocks
        return F.when(whole, F.sqrt((blocks - 1) * F.var_pop(name)))

    names = {"alpha": "alpha_error", "beta_market": "beta_market_error", "beta_smb": "beta_smb_error", "beta_hml": "beta_hml_error"}
    errors = leave_out_fits(data, dates, blocks).groupBy("symbol").agg(*[error(k).alias(v) for k, v in names.items()])
    known = fits.where("status = 'ok'").select("symbol", "alpha").join(errors, "symbol", "left")
    t = F.when(F.col("alpha_error") >= 1e-12, F.col("alpha") / F.col("alpha_error"))
    return known.select("symbol", "alpha", "alpha_error", t.alias("alpha_t"), *list(names.values())[1:])


def factor_premia(data: DataFrame, fits: DataFrame) -> DataFrame:
    """What stocks earned per unit of each exposure: on every date their returns are fitted on their betas.

    Output: factor ('intercept' and the three factors), dates, premium (the mean over the
    dates), standard_error and t_statistic. Without a fit dates is 0 and the rest NULL.
    """
    betas = fits.where("status = 'ok'").select("symbol", *[F.col(b).alias(x) for b, x in zip(FIT_COLUMNS[1:4], FACTORS)])
    moments = data.select("symbol", "date", "y").join(betas, "symbol").groupBy("date").agg(*_moment_aggregates())
    daily = _solve_named(moments, ["date"]).where("status = 'ok'")
    names = dict(zip(("intercept", *FACTORS), FIT_COLUMNS[:4]))
    one = daily.agg(*[F.struct(F.count(c).alias("dates"), F.avg(c).alias("premium"), F.stddev_samp(c).alias("spread")).alias(f) for f, c in names.items()])
    rows = one.select(F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("found")) for f in names])))
    error = F.when(F.col("found.dates") > 1, F.col("found.spread") / F.sqrt("found.dates"))
    return rows.select("factor", "found.dates", "found.premium", error.alias("standard_error")).withColumn(
        "t_statistic", F.try_divide("premium", "standard_error")
    )


def factor_correlation(factors_wide: DataFrame) -> DataFrame:
    """Pearson correlation of each factor pair over the sample dates.

    Output: factor_a, factor_b, n_obs, correlation (NULL when either factor is
    constant or fewer than two dates).
    """
    pairs = [("mkt_excess", "smb"), ("mkt_excess", "hml"), ("smb", "hml")]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (a, b) in enumerate(pairs):
        aggs += [
            F.covar_pop(a, b).alias(f"cov{i}"),
            F.var_pop(a).alias(f"va{i}"),
            F.var_pop(b).alias(f"vb{i}"),
        ]
    stats = factors_wide.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        var_ok = (F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0) & (F.col("n") >= 2)
        corr = F.col(f"cov{i}") / F.sqrt(F.col(f"va{i}") * F.col(f"vb{i}"))
        clipped = F.when(var_ok, F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)))
        rows.append(
            stats.select(
                F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"),
                F.col("n").cast("bigint").alias("n_obs"), clipped.alias("correlation"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def sector_fit_summary(fits: DataFrame, clean_universe: DataFrame) -> DataFrame:
    """Mean exposures and fit quality per sector over ok fits."""
    ok = fits.where(F.col("status") == "ok").join(clean_universe, "symbol")
    return ok.groupBy("sector").agg(
        F.count(F.lit(1)).alias("fits"),
        F.avg("alpha").alias("mean_alpha"),
        F.avg("beta_market").alias("mean_beta_market"),
        F.avg("beta_smb").alias("mean_beta_smb"),
        F.avg("beta_hml").alias("mean_beta_hml"),
        F.avg("rsquared").alias("mean_rsquared"),
    )
