"""The portfolio of fitted stocks whose return varies least under the factor model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.operators.regression import FACTORS, FIT_COLUMNS, residuals

BETAS = FIT_COLUMNS[1:4]
EXACT_FIT = 1e-12  # specific variances up to this are rounding noise
MOST_STEPS = 200


def specific_variances(data: DataFrame, fits: DataFrame) -> DataFrame:
    """Per ok fit with more than four dates: symbol, the betas and the variance that the factors don't explain.

    Stocks that the factors explain exactly are left out.
    """
    squares = residuals(data, fits).groupBy("symbol").agg(F.sum(F.col("residual") * F.col("residual")).alias("_squares"))
    usable = fits.where("status = 'ok' AND n_obs > 4").join(squares, "symbol")
    variance = F.col("_squares") / (F.col("n_obs") - 4)
    return usable.select("symbol", *BETAS, variance.alias("specific_variance")).where(F.col("specific_variance") > EXACT_FIT)


def _factor_root(factors: DataFrame) -> np.ndarray:
    """A matrix whose product with its transpose is the sample covariance of the factors."""
    row = factors.agg(*[F.covar_samp(a, b) for a in FACTORS for b in FACTORS]).first()
    values, vectors = np.linalg.eigh(np.array([v or 0.0 for v in row]).reshape(3, 3))
    return vectors * np.sqrt(values.clip(min=0))


def minimum_variance_portfolio(stocks: DataFrame, factors: DataFrame) -> DataFrame:
    """Weights, none negative and summing to 1, that give the portfolio the smallest variance.

    ``stocks`` has symbol, the betas and specific_variance; ``factors`` one row per date.
    Output: symbol, weight (0 for stocks that are left out), portfolio_covariance (of the
    stock with the portfolio). Without stocks the result is empty.

    Stocks share risk only through three factors. So the best weights follow from the
    portfolio's three exposures: a stock gets what its covariance through the factors leaves
    of the portfolio's variance, divided by its specific variance. Newton's method finds the
    exposures. Each of its steps adds up ten numbers over all stocks, and no matrix of pairs of
    stocks is made. ``stocks`` is read once per step, so pass a stored table.
    """
    root = _factor_root(factors)
    loads = [sum(F.col(b) * float(root[j, k]) for j, b in enumerate(BETAS)) for k in range(3)]

    def shared(exposures: np.ndarray) -> Column:
        return sum(load * float(e) for load, e in zip(loads, exposures))

    def at(exposures: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, float]:
        """Value, slope and curvature of what is minimised, and the sum of the unscaled weights."""
        room = F.greatest(F.lit(0.0), 1 - shared(exposures))
        weight, held = room / F.col("specific_variance"), F.when(room > 0, 1 / F.col("specific_variance")).otherwise(0.0)
        sums = [room * weight, weight, *[a * weight for a in loads], *[a * b * held for a in loads for b in loads]]
        found = np.array([v or 0.0 for v in stocks.agg(*[F.sum(s) for s in sums]).first()])
        return (exposures @ exposures + found[0]) / 2, exposures - found[2:5], np.eye(3) + found[5:].reshape(3, 3), found[1]

    exposures = np.zeros(3)
    value, slope, curvature, total = at(exposures)
    for _ in range(MOST_STEPS):
        step = -np.linalg.solve(curvature, slope)
        if np.abs(step).max() <= 1e-11 * max(1.0, np.abs(exposures).max()):
            break
        tried = at(exposures + step)
        while tried[0] > value + 1e-4 * (slope @ step) + 1e-12 * abs(value):
            step = step / 2
            tried = at(exposures + step)
        exposures = exposures + step
        value, slope, curvature, total = tried
    else:
        raise ArithmeticError(f"no minimum found in {MOST_STEPS} steps")
    through_factors, scale = shared(exposures), F.lit(float(total) or 1.0)
    return stocks.select(
        "symbol",
        (F.greatest(F.lit(0.0), 1 - through_factors) / F.col("specific_variance") / scale).alias("weight"),
        (F.greatest(F.lit(1.0), through_factors) / scale).alias("portfolio_covariance"),
    )
