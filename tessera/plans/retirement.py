"""Queries over savings plans and monthly market series (``retirement_plans``,
``equity_monthly``, ``cpi_monthly``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import retirement as rt
from tessera.operators import returns as rr
from tessera.session import ensure_checkpoint_dir, use_utc
from tessera.sources.tables import read_table


def _series(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, base, "equity_monthly"), read_table(spark, base, "cpi_monthly")


def _index_arrays(spark: SparkSession, base: str) -> DataFrame:
    """The arrays of each index: one row each, used by a size check and up to two joins, so made once."""
    ensure_checkpoint_dir(spark)
    return rt.series_arrays(rr.real_returns(*_series(spark, base))).checkpoint(eager=True)


def plan_layout(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Plans with their slice bounds (see ``plan_geometry``) and the per-index arrays."""
    arrays = _index_arrays(spark, base)
    return rt.plan_geometry(read_table(spark, base, "retirement_plans"), arrays), arrays


def real_monthly_returns(spark: SparkSession, base: str) -> DataFrame:
    """Monthly real return of each index (dividend-adjusted growth minus its region's inflation)."""
    return rr.real_returns(*_series(spark, base))


def series_month_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Months inside each index's span missing from its equity or its region's inflation series."""
    return rr.month_gaps(*_series(spark, base))


def return_series_slice(spark: SparkSession, base: str) -> DataFrame:
    """Every month of each plan's slice of its index returns, renumbered from zero."""
    return rt.slice_rows(*plan_layout(spark, base))


def plan_month_rate_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The monthly rate each plan uses in each month of its life, up to its first missing month."""
    return rt.monthly_rates(*plan_layout(spark, base))


def plan_validation_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every reason a plan cannot be projected or searched, one row per plan and reason."""
    geo, _ = plan_layout(spark, base)
    return rt.validation_errors(geo)


def plan_future_capital(spark: SparkSession, base: str) -> DataFrame:
    """Capital at the end of each plan's saving phase, or why it cannot be computed."""
    return rt.future_capital(*plan_layout(spark, base))


def plan_projection_job(spark: SparkSession, base: str) -> DataFrame:
    """Capital at retirement and at the end of retirement for every plan, or the error."""
    return rt.projection(*plan_layout(spark, base))


def plan_capital_path(spark: SparkSession, base: str) -> DataFrame:
    """Capital after every month of each projectable plan's saving and retirement phases."""
    return rt.capital_path(*plan_layout(spark, base))


def plan_min_saving_months(spark: SparkSession, base: str) -> DataFrame:
    """Smallest number of saving months that keeps each plan's final capital positive, or the error."""
    return rt.min_saving_months(*plan_layout(spark, base))


def plan_history_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Each index plan tried from every month of its index's history: starts, those whose money lasts, and the worst."""
    arrays = _index_arrays(spark, base)
    return rt.history_backtest(read_table(spark, base, "retirement_plans"), arrays)


def plan_safe_spending(spark: SparkSession, base: str) -> DataFrame:
    """Highest monthly spending in retirement that each index plan could have kept up from every start, and the start that sets it."""
    arrays = _index_arrays(spark, base)
    return rt.safe_spending(read_table(spark, base, "retirement_plans"), arrays)


# The results stated in SQL (DuckDB dialect), for tests. Slices are found by joining on month ids,
# months are walked one by one, and capital is folded with list_reduce in month order.
_RETURNS = """
WITH eq AS (
  SELECT DISTINCT ON (index_code, month_id) * FROM equity_monthly
), cp AS (
  SELECT DISTINCT ON (region_code, month_id) * FROM cpi_monthly
), j AS (
  SELECT e.index_code, e.region_code, e.month_id,
         CAST(substr(e.month_id, 1, 4) AS INTEGER) * 12 + CAST(substr(e.month_id, 6, 2) AS INTEGER) - 1 AS mnum,
         e.level, e.annual_dividend, c.cpi
  FROM eq e JOIN cp c USING (region_code, month_id)
), lagged AS (
  SELECT *, lag(mnum) OVER w AS pm, lag(level) OVER w AS pl, lag(cpi) OVER w AS pc
  FROM j WINDOW w AS (PARTITION BY index_code ORDER BY mnum)
), rated AS (
  SELECT index_code, month_id, mnum, (level + annual_dividend / 12.0) / pl - cpi / pc AS rate
  FROM lagged WHERE pm = mnum - 1
), returns AS (
  SELECT index_code, month_id, CAST(mnum - min(mnum) OVER (PARTITION BY index_code) AS INTEGER) AS idx, rate
  FROM rated
)
"""

_SLICES = _RETURNS + """
, starts AS (
  SELECT p.plan_id, r.idx AS s FROM retirement_plans p
  JOIN returns r ON r.index_code = p.index_code AND r.month_id = p.from_month
), ends AS (
  SELECT p.plan_id, r.idx AS u FROM retirement_plans p
  JOIN returns r ON r.index_code = p.index_code AND r.month_id = p.until_month
), bounds AS (
  SELECT p.plan_id, p.index_code, st.s, CASE WHEN en.u >= st.s THEN en.u END AS u
  FROM retirement_plans p JOIN starts st USING (plan_id) LEFT JOIN ends en USING (plan_id)
), slice AS (
  SELECT b.plan_id, CAST(r.idx - b.s AS INTEGER) AS slice_idx, r.month_id, r.rate
  FROM bounds b JOIN returns r ON r.index_code = b.index_code AND r.idx >= b.s AND (b.u IS NULL OR r.idx < b.u)
), lasts AS (
  SELECT p.plan_id, coalesce(max(s.slice_idx), -1) AS last
  FROM retirement_plans p LEFT JOIN slice s USING (plan_id) GROUP BY p.plan_id
), needed AS (
  SELECT p.plan_id, p.month_offset + k AS m, k
  FROM retirement_plans p, range(0, 12 * (p.years_saving + p.years_retired)) t(k)
  WHERE p.index_code IS NOT NULL
), first_gap AS (
  SELECT n.plan_id, min(n.m) AS m
  FROM needed n LEFT JOIN slice s ON s.plan_id = n.plan_id AND s.slice_idx = n.m
  WHERE s.rate IS NULL GROUP BY n.plan_id
), plan_info AS (
  SELECT p.*, l.last, g.m AS gap_month,
         CASE WHEN p.index_code IS NOT NULL THEN 'index'
              WHEN p.annual_rate IS NOT NULL THEN 'fixed' ELSE 'none' END AS kind,
         CASE WHEN p.index_code IS NOT NULL THEN coalesce(g.m, p.month_offset + 100000) - p.month_offset END AS avail
  FROM retirement_plans p JOIN lasts l USING (plan_id) LEFT JOIN first_gap g USING (plan_id)
), month_rates AS (
  SELECT n.plan_id, CAST(n.k AS INTEGER) AS month_no, s.rate
  FROM needed n JOIN plan_info i USING (plan_id) JOIN slice s ON s.plan_id = n.plan_id AND s.slice_idx = n.m
  WHERE n.k < i.avail
  UNION ALL
  SELECT p.plan_id, CAST(k AS INTEGER), p.annual_rate / 12.0
  FROM retirement_plans p, range(0, 12 * (p.years_saving + p.years_retired)) t(k)
  WHERE p.index_code IS NULL AND p.annual_rate IS NOT NULL
), rate_lists AS (
  SELECT plan_id, list(rate ORDER BY month_no) AS rates FROM month_rates GROUP BY plan_id
)
"""

PLAN_HISTORY_BACKTEST_SQL = _RETURNS + """
, runs AS (
  SELECT index_code, min(CAST(substr(month_id, 1, 4) AS INTEGER) * 12 + CAST(substr(month_id, 6, 2) AS INTEGER) - 1) AS first_month,
         count(*) AS months, list(rate ORDER BY idx) AS rates
  FROM (SELECT *, idx - row_number() OVER (PARTITION BY index_code ORDER BY idx) AS run FROM returns WHERE rate IS NOT NULL)
  GROUP BY index_code, run
), lives AS (
  SELECT *, row_number() OVER () AS life, 12 * years_saving AS s, 12 * (years_saving + years_retired) AS n
  FROM retirement_plans WHERE index_code IS NOT NULL
), tried AS (
  SELECT p.life, r.first_month + k AS m,
         list_reduce(r.rates[k + p.s + 1:k + p.n], lambda c, x: c * (1.0 + x) + 0 - p.expenses,
                     list_reduce(r.rates[k + 1:k + p.s], lambda c, x: c * (1.0 + x) + p.net_income - p.expenses,
                                 p.initial_capital)) AS capital
  FROM lives p JOIN runs r USING (index_code), range(0, r.months - p.n + 1) t(k)
), summed AS (
  SELECT life, count(*) AS starts, count(*) FILTER (WHERE capital > 0) AS survived,
         min({'capital': capital, 'm': m}) AS worst
  FROM tried GROUP BY life
)
SELECT plan_id, CAST(coalesce(starts, 0) AS INTEGER) AS starts, CAST(coalesce(survived, 0) AS INTEGER) AS survived,
       CASE WHEN starts > 0 THEN printf('%04d.%02d', worst.m // 12, worst.m % 12 + 1) END AS worst_start,
       worst.capital AS worst_capital
FROM lives LEFT JOIN summed USING (life)
"""

REAL_MONTHLY_RETURNS_SQL = _RETURNS + "SELECT index_code, month_id, idx, rate FROM returns"

SERIES_MONTH_GAPS_SQL = """
WITH eq AS (
  SELECT DISTINCT index_code, region_code, month_id,
         CAST(substr(month_id, 1, 4) AS INTEGER) * 12 + CAST(substr(month_id, 6, 2) AS INTEGER) - 1 AS mnum
  FROM equity_monthly
), spans AS (
  SELECT index_code, min(region_code) AS region_code, min(mnum) AS lo, max(mnum) AS hi FROM eq GROUP BY index_code
), months AS (
  SELECT index_code, region_code, m AS mnum FROM spans, range(lo, hi + 1) t(m)
), ids AS (
  SELECT *, printf('%04d.%02d', mnum // 12, mnum % 12 + 1) AS month_id FROM months
)
SELECT index_code, month_id, 'equity' AS missing_in, region_code FROM ids
WHERE NOT EXISTS (SELECT 1 FROM equity_monthly e WHERE e.index_code = ids.index_code AND e.month_id = ids.month_id)
UNION ALL
SELECT index_code, month_id, 'cpi', region_code FROM ids
WHERE NOT EXISTS (SELECT 1 FROM cpi_monthly c WHERE c.region_code = ids.region_code AND c.month_id = ids.month_id)
"""

RETURN_SERIES_SLICE_SQL = _SLICES + "SELECT plan_id, slice_idx, month_id, rate FROM slice"

PLAN_MONTH_RATE_LOOKUP_SQL = _SLICES + "SELECT plan_id, month_no, rate FROM month_rates"

PLAN_VALIDATION_ERRORS_SQL = _SLICES + """
SELECT plan_id, 'MORE_EXPENSES_THAN_INCOME' AS error_code, CAST(NULL AS INTEGER) AS error_month,
       CAST(NULL AS INTEGER) AS error_max
FROM retirement_plans WHERE net_income <= expenses
UNION ALL
SELECT plan_id, 'NO_RATE', NULL, NULL FROM plan_info WHERE kind = 'none'
UNION ALL
SELECT plan_id, CASE WHEN gap_month > last THEN 'MONTH_OUT_OF_BOUNDS' ELSE 'MONTH_MISSING' END,
       CAST(gap_month AS INTEGER), CAST(last AS INTEGER)
FROM plan_info WHERE kind = 'index' AND gap_month IS NOT NULL
"""

PLAN_FUTURE_CAPITAL_SQL = _SLICES + """
SELECT i.plan_id, CAST(12 * i.years_saving AS INTEGER) AS months,
       CASE WHEN i.years_saving = 0 THEN i.initial_capital
            WHEN i.kind = 'none' OR (i.kind = 'index' AND i.avail < 12 * i.years_saving) THEN NULL
            ELSE list_reduce(l.rates[1:12 * i.years_saving],
                             lambda c, r: c * (1.0 + r) + i.net_income - i.expenses, i.initial_capital) END AS capital,
       CASE WHEN i.years_saving = 0 THEN NULL
            WHEN i.kind = 'none' THEN 'NO_RATE'
            WHEN i.kind = 'index' AND i.avail < 12 * i.years_saving
              THEN CASE WHEN i.month_offset + i.avail > i.last THEN 'MONTH_OUT_OF_BOUNDS' ELSE 'MONTH_MISSING' END
       END AS error_code
FROM plan_info i LEFT JOIN rate_lists l USING (plan_id)
"""

PLAN_PROJECTION_JOB_SQL = _SLICES + """
, projected AS (
  SELECT i.*, 12 * i.years_saving AS s, 12 * i.years_retired AS t,
         CASE WHEN i.kind = 'none' THEN 'NO_RATE'
              WHEN i.kind = 'index' AND i.avail < 12 * (i.years_saving + i.years_retired)
                THEN CASE WHEN i.month_offset + i.avail > i.last THEN 'MONTH_OUT_OF_BOUNDS' ELSE 'MONTH_MISSING' END
         END AS err,
         list_reduce(l.rates[1:12 * i.years_saving],
                     lambda c, r: c * (1.0 + r) + i.net_income - i.expenses, i.initial_capital) AS c1,
         l.rates AS rates
  FROM plan_info i LEFT JOIN rate_lists l USING (plan_id)
), finished AS (
  SELECT *, list_reduce(rates[s + 1:s + t], lambda c, r: c * (1.0 + r) + 0 - expenses, c1) AS c2 FROM projected
)
SELECT plan_id,
       CASE WHEN err IS NULL THEN CAST(floor(c1 + 0.5) AS BIGINT) END AS capital_at_retirement,
       CASE WHEN err IS NULL THEN CAST(floor(c2 + 0.5) AS BIGINT) END AS capital_after_death,
       err AS error_code,
       CASE WHEN err LIKE 'MONTH%' THEN CAST(month_offset + avail AS INTEGER) END AS error_month,
       CASE WHEN err LIKE 'MONTH%' THEN CAST(last AS INTEGER) END AS error_max
FROM finished
"""

PLAN_MIN_SAVING_MONTHS_SQL = _SLICES + """
, search_gap AS (
  SELECT i.plan_id, coalesce(min(t.m), i.month_offset) AS gap
  FROM plan_info i
  LEFT JOIN range(-100000, 100000) t(m) ON t.m >= i.month_offset AND t.m <= i.last + 1
       AND NOT EXISTS (SELECT 1 FROM slice s WHERE s.plan_id = i.plan_id AND s.slice_idx = t.m AND s.rate IS NOT NULL)
  WHERE i.kind = 'index'
  GROUP BY i.plan_id, i.month_offset
), runs AS (
  SELECT s.plan_id, s.slice_idx - i.month_offset AS k, s.rate
  FROM slice s JOIN plan_info i USING (plan_id) JOIN search_gap g USING (plan_id)
  WHERE s.slice_idx >= i.month_offset AND s.slice_idx < g.gap
), pref AS (
  SELECT plan_id, k + 1 AS j,
         product(1.0 + rate) OVER (PARTITION BY plan_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS g
  FROM runs
), pref2 AS (
  SELECT plan_id, j, g, sum(1.0 / g) OVER (PARTITION BY plan_id ORDER BY j ROWS UNBOUNDED PRECEDING) AS h
  FROM pref
  UNION ALL
  SELECT plan_id, 0, 1.0, 0.0 FROM plan_info WHERE kind = 'index'
), index_candidates AS (
  SELECT i.plan_id, m.j AS m,
         e.g * (i.initial_capital + (i.net_income - i.expenses) * m.h - i.expenses * (e.h - m.h)) AS f
  FROM plan_info i JOIN search_gap sg USING (plan_id)
  JOIN pref2 m ON m.plan_id = i.plan_id AND m.j <= least(12000, sg.gap - i.month_offset - 12 * i.years_retired)
  JOIN pref2 e ON e.plan_id = i.plan_id AND e.j = m.j + 12 * i.years_retired
  WHERE i.kind = 'index'
), index_found AS (
  SELECT plan_id, min(m) AS m FROM index_candidates WHERE f > 0 GROUP BY plan_id
), fixed_candidates AS (
  SELECT i.plan_id, t.m,
         CASE WHEN i.annual_rate = 0
              THEN i.initial_capital + (i.net_income - i.expenses) * t.m - i.expenses * 12.0 * i.years_retired
              ELSE pow(1.0 + i.annual_rate / 12.0, 12.0 * i.years_retired)
                     * (pow(1.0 + i.annual_rate / 12.0, t.m) * i.initial_capital
                        + (i.net_income - i.expenses) * (pow(1.0 + i.annual_rate / 12.0, t.m) - 1.0) / (i.annual_rate / 12.0))
                   - i.expenses * (pow(1.0 + i.annual_rate / 12.0, 12.0 * i.years_retired) - 1.0) / (i.annual_rate / 12.0)
         END AS f
  FROM plan_info i, range(0, 12001) t(m)
  WHERE i.kind = 'fixed' AND i.net_income > i.expenses
), fixed_found AS (
  SELECT plan_id, min(m) AS m FROM fixed_candidates WHERE f > 0 GROUP BY plan_id
), decided AS (
  SELECT i.plan_id, i.kind, i.last, i.month_offset, i.net_income, i.expenses, sg.gap,
         coalesce(x.m, ff.m) AS m,
         sg.gap - i.month_offset - 12 * i.years_retired + 1 AS m_err
  FROM plan_info i LEFT JOIN search_gap sg USING (plan_id)
  LEFT JOIN index_found x USING (plan_id) LEFT JOIN fixed_found ff USING (plan_id)
), coded AS (
  SELECT plan_id, last, gap,
         CASE WHEN net_income <= expenses THEN NULL ELSE m END AS m,
         CASE WHEN net_income <= expenses THEN 'MORE_EXPENSES_THAN_INCOME'
              WHEN kind = 'none' THEN 'NO_RATE'
              WHEN m IS NOT NULL THEN NULL
              WHEN kind = 'fixed' THEN 'UNREACHABLE'
              WHEN m_err > 12000 THEN 'UNREACHABLE'
              WHEN gap > last THEN 'MONTH_OUT_OF_BOUNDS'
              ELSE 'MONTH_MISSING' END AS code
  FROM decided
)
SELECT plan_id, CAST(m AS INTEGER) AS months_saving, code AS error_code,
       CASE WHEN code LIKE 'MONTH%' THEN CAST(gap AS INTEGER) END AS error_month,
       CASE WHEN code LIKE 'MONTH%' THEN CAST(last AS INTEGER) END AS error_max
FROM coded
"""
