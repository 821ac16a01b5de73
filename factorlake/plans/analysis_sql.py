"""Check SQL (DuckDB dialect) of the analysis chain with default parameters.

Each constant restates one stage over the landed tables, built on the check
SQL of the stages before it; tests compare the Spark stages with them.
"""

from factorlake.operators.closes import LATEST_PRICES_SQL, SECTOR_PRICES_SQL
from factorlake.operators.factors import DAILY_RISK_FREE_SQL, MARKET_LEVEL_SQL
from factorlake.operators.fundamentals import SIX_PORTFOLIOS_SQL
from factorlake.operators.universe import UNIVERSE_CLEAN_SQL
from factorlake.sources.tables import MARKET_INDEX_CLOSES_SQL

PORTFOLIO_PRICES_SQL = f"""
WITH prices AS ({SECTOR_PRICES_SQL}),
members AS (SELECT * FROM ({SIX_PORTFOLIOS_SQL}) WHERE symbol IN (SELECT symbol FROM prices)),
sizes AS (SELECT portfolio, count(*) AS members FROM members GROUP BY portfolio),
cal AS (SELECT DISTINCT date FROM prices),
sums AS (SELECT m.portfolio, p.date, count(p.close) AS priced, sum(p.close) AS total
         FROM members m JOIN prices p USING (symbol) GROUP BY m.portfolio, p.date)
SELECT z.portfolio, c.date, z.members, CASE WHEN s.priced = z.members THEN s.total END AS price
FROM sizes z CROSS JOIN cal c LEFT JOIN sums s ON s.portfolio = z.portfolio AND s.date = c.date
"""

ALIGNED_PANEL_SQL = f"""
WITH obs AS (
  SELECT 'stock' AS kind, symbol AS series, date, close AS value FROM ({SECTOR_PRICES_SQL})
  UNION ALL SELECT 'portfolio', portfolio, date, price FROM ({PORTFOLIO_PRICES_SQL})
  UNION ALL SELECT 'index', index_name, date, close FROM ({MARKET_INDEX_CLOSES_SQL})
  UNION ALL SELECT 'market', 'market', date, market FROM ({MARKET_LEVEL_SQL})),
cal AS (SELECT DISTINCT date FROM obs),
series AS (SELECT DISTINCT kind, series FROM obs)
SELECT s.kind, s.series, c.date, o.value
FROM series s CROSS JOIN cal c
LEFT JOIN obs o ON o.kind = s.kind AND o.series = s.series AND o.date = c.date
"""

FORWARD_FILL_SQL = f"""
SELECT kind, series, date,
       last_value(value IGNORE NULLS) OVER (
         PARTITION BY kind, series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM ({ALIGNED_PANEL_SQL})
"""

SIMPLE_RETURNS_SQL = f"""
WITH r AS (
  SELECT kind, series, date,
         value / NULLIF(lag(value) OVER w, 0) - 1 AS ret,
         row_number() OVER w AS rn
  FROM ({FORWARD_FILL_SQL})
  WINDOW w AS (PARTITION BY kind, series ORDER BY date))
SELECT kind, series, date, ret FROM r WHERE rn > 1
"""

ANNUALIZED_VOLATILITY_SQL = f"""
SELECT kind, series, count(ret) AS observations,
       CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) * sqrt(252) END AS volatility
FROM ({SIMPLE_RETURNS_SQL}) GROUP BY kind, series
"""

FACTOR_RETURNS_SQL = f"""
WITH r AS ({SIMPLE_RETURNS_SQL}),
rf AS ({DAILY_RISK_FREE_SQL}),
d AS (SELECT date FROM r UNION SELECT date FROM rf),
p AS (
  SELECT date,
    max(CASE WHEN kind = 'market' AND series = 'market' THEN ret END) AS market_ret,
    max(CASE WHEN kind = 'portfolio' AND series = 'sg' THEN ret END) AS sg,
    max(CASE WHEN kind = 'portfolio' AND series = 'sn' THEN ret END) AS sn,
    max(CASE WHEN kind = 'portfolio' AND series = 'sv' THEN ret END) AS sv,
    max(CASE WHEN kind = 'portfolio' AND series = 'bg' THEN ret END) AS bg,
    max(CASE WHEN kind = 'portfolio' AND series = 'bn' THEN ret END) AS bn,
    max(CASE WHEN kind = 'portfolio' AND series = 'bv' THEN ret END) AS bv
  FROM r WHERE kind IN ('market', 'portfolio') GROUP BY date)
SELECT d.date, rf.rf, p.market_ret, p.market_ret - rf.rf AS mkt_excess,
       (sg + sn + sv) / 3 - (bg + bn + bv) / 3 AS smb,
       (sv + bv) / 2 - (sg + bg) / 2 AS hml
FROM d LEFT JOIN p USING (date) LEFT JOIN rf USING (date)
"""

INTERPOLATE_LINEAR_SQL = f"""
WITH f AS ({FACTOR_RETURNS_SQL}),
obs AS (
  SELECT kind, series, date, ret AS value FROM ({SIMPLE_RETURNS_SQL})
  UNION ALL SELECT 'factor', 'rf', date, rf FROM f
  UNION ALL SELECT 'factor', 'mkt_excess', date, mkt_excess FROM f
  UNION ALL SELECT 'factor', 'smb', date, smb FROM f
  UNION ALL SELECT 'factor', 'hml', date, hml FROM f),
series AS (SELECT DISTINCT kind, series FROM obs),
grid AS (
  SELECT s.kind, s.series, c.date, o.value
  FROM series s CROSS JOIN (SELECT date FROM f) c
  LEFT JOIN obs o ON o.kind = s.kind AND o.series = s.series AND o.date = c.date),
pos AS (SELECT *, row_number() OVER (PARTITION BY kind, series ORDER BY date) AS p FROM grid),
k AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN p END IGNORE NULLS) OVER up AS prev_p,
    last_value(value IGNORE NULLS) OVER up AS prev_v,
    first_value(CASE WHEN value IS NOT NULL THEN p END IGNORE NULLS) OVER down AS next_p,
    first_value(value IGNORE NULLS) OVER down AS next_v
  FROM pos
  WINDOW up AS (PARTITION BY kind, series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY kind, series ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT kind, series, date,
  CASE WHEN value IS NOT NULL THEN value
       WHEN prev_p IS NULL THEN NULL
       WHEN next_p IS NULL THEN prev_v
       ELSE prev_v + (next_v - prev_v) * (p - prev_p) / (next_p - prev_p) END AS value
FROM k
"""

COMPLETE_DATES_SQL = f"""
WITH i AS ({INTERPOLATE_LINEAR_SQL}),
keep AS (SELECT kind, series FROM i GROUP BY kind, series HAVING kind <> 'stock' OR count(value) > 0)
SELECT date FROM i JOIN keep USING (kind, series) GROUP BY date HAVING count(value) = count(*)
"""

def _fits_sql(target: str) -> str:
    """Fit SQL with dependent variable ``target`` (an expression of y and rf)."""
    return f"""
WITH i AS ({INTERPOLATE_LINEAR_SQL}),
d AS ({COMPLETE_DATES_SQL}),
x AS (
  SELECT date,
    max(CASE WHEN series = 'rf' THEN value END) AS rf,
    max(CASE WHEN series = 'mkt_excess' THEN value END) AS x1,
    max(CASE WHEN series = 'smb' THEN value END) AS x2,
    max(CASE WHEN series = 'hml' THEN value END) AS x3
  FROM i WHERE kind = 'factor' AND date IN (SELECT date FROM d) GROUP BY date),
y AS (SELECT series AS symbol, date, value AS y FROM i WHERE kind = 'stock' AND date IN (SELECT date FROM d)),
m AS (
  SELECT symbol, count(t) AS n, avg(t) AS my, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3,
    var_pop(x1) AS c11, var_pop(x2) AS c22, var_pop(x3) AS c33,
    covar_pop(x1, x2) AS c12, covar_pop(x1, x3) AS c13, covar_pop(x2, x3) AS c23,
    covar_pop(x1, t) AS g1, covar_pop(x2, t) AS g2, covar_pop(x3, t) AS g3, var_pop(t) AS vy
  FROM (SELECT symbol, date, {target} AS t, x1, x2, x3 FROM y JOIN x USING (date)) GROUP BY symbol),
stocks AS (SELECT DISTINCT series AS symbol FROM i WHERE kind = 'stock' AND value IS NOT NULL),
adj AS (
  SELECT s.symbol, m.*,
    c22 * c33 - c23 * c23 AS a11, c13 * c23 - c12 * c33 AS a12, c12 * c23 - c13 * c22 AS a13,
    c11 * c33 - c13 * c13 AS a22, c12 * c13 - c11 * c23 AS a23, c11 * c22 - c12 * c12 AS a33
  FROM stocks s LEFT JOIN m USING (symbol)),
sol AS (
  SELECT *, c11 * a11 + c12 * a12 + c13 * a13 AS det FROM adj),
beta AS (
  SELECT *,
    (a11 * g1 + a12 * g2 + a13 * g3) / det AS b1,
    (a12 * g1 + a22 * g2 + a23 * g3) / det AS b2,
    (a13 * g1 + a23 * g2 + a33 * g3) / det AS b3,
    CASE WHEN coalesce(n, 0) < 4 THEN 'too_few_rows'
         WHEN det <= 1e-12 * c11 * c22 * c33 OR c11 <= 0 OR c22 <= 0 OR c33 <= 0 THEN 'singular'
         ELSE 'ok' END AS status
  FROM sol)
SELECT symbol,
  CASE WHEN status = 'ok' THEN my - (b1 * m1 + b2 * m2 + b3 * m3) END AS alpha,
  CASE WHEN status = 'ok' THEN b1 END AS beta_market,
  CASE WHEN status = 'ok' THEN b2 END AS beta_smb,
  CASE WHEN status = 'ok' THEN b3 END AS beta_hml,
  CASE WHEN status = 'ok' AND vy > 0 THEN (b1 * g1 + b2 * g2 + b3 * g3) / vy END AS rsquared,
  coalesce(n, 0) AS n_obs, status
FROM beta
"""


FACTOR_REGRESSION_SQL = _fits_sql("y")

EXCESS_RETURN_FITS_SQL = _fits_sql("y - rf")

_FIT_INPUT_SQL = f"""
WITH i AS ({INTERPOLATE_LINEAR_SQL}),
d AS ({COMPLETE_DATES_SQL}),
x AS (
  SELECT date,
    max(CASE WHEN series = 'rf' THEN value END) AS rf,
    max(CASE WHEN series = 'mkt_excess' THEN value END) AS mkt_excess,
    max(CASE WHEN series = 'smb' THEN value END) AS smb,
    max(CASE WHEN series = 'hml' THEN value END) AS hml
  FROM i WHERE kind = 'factor' AND date IN (SELECT date FROM d) GROUP BY date)
SELECT i.series AS symbol, x.date, i.value AS y, x.rf, x.mkt_excess, x.smb, x.hml
FROM i JOIN x ON i.date = x.date WHERE i.kind = 'stock'
"""

RESIDUALS_SQL = f"""
WITH f AS (SELECT * FROM ({FACTOR_REGRESSION_SQL}) WHERE status = 'ok')
SELECT symbol, date,
  alpha + beta_market * mkt_excess + beta_smb * smb + beta_hml * hml AS fitted,
  y - (alpha + beta_market * mkt_excess + beta_smb * smb + beta_hml * hml) AS residual
FROM ({_FIT_INPUT_SQL}) JOIN f USING (symbol)
"""

RETURN_ATTRIBUTION_SQL = f"""
WITH f AS (SELECT * FROM ({FACTOR_REGRESSION_SQL}) WHERE status = 'ok')
SELECT symbol, date, y AS ret, alpha,
  beta_market * mkt_excess AS market, beta_smb * smb AS size, beta_hml * hml AS value,
  y - alpha - beta_market * mkt_excess - beta_smb * smb - beta_hml * hml AS residual
FROM ({_FIT_INPUT_SQL}) JOIN f USING (symbol)
"""

FACTOR_CORRELATION_SQL = f"""
WITH x AS (SELECT DISTINCT date, mkt_excess, smb, hml FROM ({_FIT_INPUT_SQL})),
pairs AS (
  SELECT 'mkt_excess' AS factor_a, 'smb' AS factor_b, count(*) AS n,
         covar_pop(mkt_excess, smb) AS c, var_pop(mkt_excess) AS va, var_pop(smb) AS vb FROM x
  UNION ALL
  SELECT 'mkt_excess', 'hml', count(*), covar_pop(mkt_excess, hml), var_pop(mkt_excess), var_pop(hml) FROM x
  UNION ALL
  SELECT 'smb', 'hml', count(*), covar_pop(smb, hml), var_pop(smb), var_pop(hml) FROM x)
SELECT factor_a, factor_b, n AS n_obs,
  CASE WHEN va > 0 AND vb > 0 AND n >= 2 THEN least(greatest(c / sqrt(va * vb), -1.0), 1.0) END AS correlation
FROM pairs
"""

SECTOR_FIT_SUMMARY_SQL = f"""
SELECT c.sector, count(*) AS fits, avg(alpha) AS mean_alpha, avg(beta_market) AS mean_beta_market,
       avg(beta_smb) AS mean_beta_smb, avg(beta_hml) AS mean_beta_hml, avg(rsquared) AS mean_rsquared
FROM ({FACTOR_REGRESSION_SQL}) f JOIN ({UNIVERSE_CLEAN_SQL}) c USING (symbol)
WHERE status = 'ok' GROUP BY c.sector
"""

VOLATILITY_SCREEN_SQL = f"""
SELECT series AS symbol, volatility FROM ({ANNUALIZED_VOLATILITY_SQL})
WHERE kind = 'stock' AND volatility < 0.2
"""

FIT_SUMMARY_SQL = f"""
SELECT count(*) AS fits, max(rsquared) AS max_rsquared, max(alpha) AS max_alpha,
       avg(alpha) AS mean_alpha, CASE WHEN count(*) >= 2 THEN stddev_samp(alpha) END AS std_alpha
FROM ({FACTOR_REGRESSION_SQL}) WHERE status = 'ok'
"""

_SCORED_SQL = f"""
SELECT f.*, s.max_rsquared, s.max_alpha,
  round_even(abs(f.alpha - s.mean_alpha) / CASE WHEN s.std_alpha <> 0 THEN s.std_alpha END * 100, 0) / 100
    AS std_from_mean
FROM ({FACTOR_REGRESSION_SQL}) f CROSS JOIN ({FIT_SUMMARY_SQL}) s
WHERE f.status = 'ok'
"""

ALPHA_OUTLIERS_SQL = f"""
SELECT symbol, alpha, std_from_mean FROM ({_SCORED_SQL}) WHERE std_from_mean >= 6
"""

OBJECTIVE_SCORES_SQL = f"""
SELECT symbol, alpha, beta_market, beta_smb, beta_hml, rsquared, std_from_mean,
       0.0008 * pow(rsquared - max_rsquared, 2) + 0.9992 * pow(alpha - max_alpha, 2) AS objective
FROM ({_SCORED_SQL}) WHERE std_from_mean IS NULL OR std_from_mean < 6
"""

SHORTLIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY objective NULLS LAST, symbol) AS INTEGER) AS rank,
       symbol, objective, alpha, rsquared
FROM ({OBJECTIVE_SCORES_SQL})
ORDER BY objective NULLS LAST, symbol
LIMIT 10
"""

BUDGET_ALLOCATION_SQL = f"""
WITH picks AS ({SHORTLIST_SQL}), latest AS ({LATEST_PRICES_SQL})
SELECT p.symbol, CAST(round_even(1000.0 / l.close, 0) AS BIGINT) AS shares, l.close AS price,
       CAST(round_even(1000.0 / l.close, 0) AS BIGINT) * l.close AS subtotal, p.rsquared, p.alpha
FROM picks p LEFT JOIN latest l USING (symbol)
"""

PORTFOLIO_COST_SQL = f"""
SELECT count(*) AS picks, round_even(coalesce(sum(subtotal), 0) * 100, 0) / 100 AS total
FROM ({BUDGET_ALLOCATION_SQL})
"""
