import pytest

from tessera.operators import retirement as rt
from tessera.operators import returns as rr
from tessera.plans import retirement as q
from tests.compare import assert_same_rows

CASES = [
    ("real_monthly_returns", q.REAL_MONTHLY_RETURNS_SQL),
    ("series_month_gaps", q.SERIES_MONTH_GAPS_SQL),
    ("return_series_slice", q.RETURN_SERIES_SLICE_SQL),
    ("plan_month_rate_lookup", q.PLAN_MONTH_RATE_LOOKUP_SQL),
    ("plan_validation_errors", q.PLAN_VALIDATION_ERRORS_SQL),
    ("plan_future_capital", q.PLAN_FUTURE_CAPITAL_SQL),
    ("plan_projection_job", q.PLAN_PROJECTION_JOB_SQL),
    ("plan_min_saving_months", q.PLAN_MIN_SAVING_MONTHS_SQL),
    ("plan_history_backtest", q.PLAN_HISTORY_BACKTEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(q, name)(spark, odd_dir), duck_odd, sql, digits=8)


PLAN_COLUMNS = (
    "plan_id bigint, index_code string, annual_rate double, from_month string, until_month string, "
    "years_saving int, years_retired int, net_income int, expenses int, initial_capital double, "
    "month_offset int")


EMPTY_SERIES = ("index_code string, base int, max_idx int, rates array<double>, present array<boolean>, "
                "next_gap array<int>, last_present array<int>, fresh array<int>, g array<double>, h array<double>")


def _fixed_plans(spark, rows):
    plans = spark.createDataFrame(rows, PLAN_COLUMNS)
    empty = spark.createDataFrame([], EMPTY_SERIES)
    return rt.plan_geometry(plans, empty), empty


def test_golden_capitals_at_four_percent(spark):
    # Saving 25 years, then 40 years retired, at 4% a year; capitals known to 1e-4.
    geo, arrays = _fixed_plans(spark, [(1, None, 0.04, "2000.01", None, 25, 40, 3000, 2000, 10000.0, 0)])
    cap = rt.future_capital(geo, arrays).collect()[0]
    assert cap.capital == pytest.approx(541267.1990, abs=1e-4)
    proj = rt.projection(geo, arrays).collect()[0]
    assert proj.capital_at_retirement == 541267
    assert proj.capital_after_death == 309868


def test_golden_minimum_saving_months(spark):
    geo, arrays = _fixed_plans(spark, [
        (1, None, 0.04, "2000.01", None, 25, 40, 3000, 2000, 10000.0, 0),
        (2, None, 0.01, "2000.01", None, 25, 40, 3000, 2999, 0.0, 0),
        (3, None, 0.04, "2000.01", None, 25, 40, 1000, 2000, 10000.0, 0),
        (4, None, None, "2000.01", None, 25, 40, 3000, 2000, 10000.0, 0),
        (5, None, -0.5, "2000.01", None, 25, 40, 3000, 2000, 10000.0, 0),
    ])
    got = {r.plan_id: (r.months_saving, r.error_code) for r in rt.min_saving_months(geo, arrays).collect()}
    assert got == {1: (277, None), 2: (8280, None), 3: (None, "MORE_EXPENSES_THAN_INCOME"),
                   4: (None, "NO_RATE"), 5: (None, "UNREACHABLE")}


def test_golden_real_returns_and_slices(spark):
    equity = spark.createDataFrame(
        [("I", "R", "2117.01", 100.0, 10.0), ("I", "R", "2117.02", 101.0, 12.0),
         ("I", "R", "2117.03", 102.0, 12.0)],
        "index_code string, region_code string, month_id string, level double, annual_dividend double")
    cpi = spark.createDataFrame([("R", "2117.01", 100.0), ("R", "2117.02", 102.0), ("R", "2117.03", 102.0)],
                                "region_code string, month_id string, cpi double")
    rows = {r.month_id: (r.idx, r.rate) for r in rr.real_returns(equity, cpi).collect()}
    assert rows["2117.02"] == (0, pytest.approx(0.0, abs=1e-12))
    assert rows["2117.03"] == (1, pytest.approx(103 / 101 - 1))


def _fold_final(rates, c0, flow, expenses, m, t):
    c = c0
    for k in range(m):
        c = c * (1 + rates[k]) + flow
    for k in range(m, m + t):
        c = c * (1 + rates[k]) - expenses
    return c


def test_index_search_equals_brute_force_fold(spark, odd_dir):
    geo, arrays = q.plan_layout(spark, odd_dir)
    found = {r.plan_id: r for r in rt.min_saving_months(geo, arrays).collect()}
    rates = {}
    for r in rt.monthly_rates(geo, arrays).collect():
        rates.setdefault(r.plan_id, {})[r.month_no] = r.rate
    checked = 0
    for p in geo.where("kind = 'index' AND net_income > expenses").collect():
        t = 12 * p.years_retired
        avail = min(p.avail, 12 * (p.years_saving + p.years_retired))
        series = [rates[p.plan_id][k] for k in range(avail)] if avail else []
        flow = p.net_income - p.expenses
        brute = None
        for m in range(0, max(0, len(series) - t) + 1):
            if m + t > len(series):
                break
            if _fold_final(series, p.initial_capital, flow, p.expenses, m, t) > 0:
                brute = m
                break
        if brute is not None:
            assert found[p.plan_id].months_saving == brute
            checked += 1
    assert checked > 0


def test_slice_bounds_and_errors_on_hand_made_series(spark, tmp_path):
    # Made-up series: index I runs 2000.01..2000.08 with 2000.05 missing from equity
    # and a null dividend in 2000.07; region R has inflation for every month.
    import duckdb

    from tests.compare import assert_same_rows
    months = [f"2000.{m:02d}" for m in range(1, 9)]
    equity = [("I", "R", m, 100.0 + i, (None if m == "2000.07" else 4.0))
              for i, m in enumerate(months) if m != "2000.05"]
    cpi = [("R", m, 100.0 + 0.5 * i) for i, m in enumerate(months)]
    plans = [
        (1, "I", None, "2000.02", None, 0, 1, 3000, 2000, 100.0, 0),       # runs to the end
        (2, "I", None, "2000.03", "2000.03", 0, 1, 3000, 2000, 100.0, 0),  # equal bounds: empty
        (3, "I", None, "2000.03", "2000.02", 0, 1, 3000, 2000, 100.0, 0),  # until earlier: to the end
        (4, "I", None, "2000.02", "2000.04", 0, 1, 3000, 2000, 100.0, 0),  # ends before 2000.04
        (5, "I", None, "1999.01", None, 0, 1, 3000, 2000, 100.0, 0),       # from absent: empty
        (6, "I", None, "2000.02", None, 0, 1, 3000, 2000, 100.0, 5),       # offset past the gap
        (7, None, None, "2000.02", None, 1, 1, 1000, 2000, 100.0, 0),      # no rate, losing money
        (8, "I", 0.05, "2000.02", None, 0, 1, 3000, 2000, 100.0, 1),       # index wins over rate
    ]
    base = tmp_path / "tables"
    base.mkdir()
    spark.createDataFrame(equity, "index_code string, region_code string, month_id string, level double, "
                                  "annual_dividend double").write.parquet(str(base / "equity_monthly.parquet"))
    spark.createDataFrame(cpi, "region_code string, month_id string, cpi double") \
        .write.parquet(str(base / "cpi_monthly.parquet"))
    spark.createDataFrame(plans, PLAN_COLUMNS).write.parquet(str(base / "retirement_plans.parquet"))
    con = duckdb.connect()
    for name in ("equity_monthly", "cpi_monthly", "retirement_plans"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet/*.parquet')")
    for name, sql in [("return_series_slice", q.RETURN_SERIES_SLICE_SQL),
                      ("plan_month_rate_lookup", q.PLAN_MONTH_RATE_LOOKUP_SQL),
                      ("plan_validation_errors", q.PLAN_VALIDATION_ERRORS_SQL),
                      ("plan_projection_job", q.PLAN_PROJECTION_JOB_SQL),
                      ("plan_min_saving_months", q.PLAN_MIN_SAVING_MONTHS_SQL)]:
        assert_same_rows(getattr(q, name)(spark, str(base)), con, sql, digits=9)
    slices = {}
    for r in q.return_series_slice(spark, str(base)).collect():
        slices.setdefault(r.plan_id, []).append(r.month_id)
    assert sorted(slices[1]) == ["2000.02", "2000.03", "2000.04", "2000.07", "2000.08"]
    assert 2 not in slices and 5 not in slices
    assert sorted(slices[3]) == ["2000.03", "2000.04", "2000.07", "2000.08"]
    assert sorted(slices[4]) == ["2000.02", "2000.03"]
    errors = {(r.plan_id, r.error_code): (r.error_month, r.error_max)
              for r in q.plan_validation_errors(spark, str(base)).collect()}
    assert errors[(2, "MONTH_OUT_OF_BOUNDS")] == (0, -1)
    assert errors[(5, "MONTH_OUT_OF_BOUNDS")] == (0, -1)
    assert (7, "NO_RATE") in errors and (7, "MORE_EXPENSES_THAN_INCOME") in errors
    # Plan 1 reads 2000.02, .03, .04, then slice month 3 has no row (gap) -> missing.
    assert errors[(1, "MONTH_MISSING")] == (3, 6)


def test_capital_path_equals_month_by_month_fold(spark, odd_dir):
    geo, arrays = q.plan_layout(spark, odd_dir)
    path = {}
    for r in rt.capital_path(geo, arrays).collect():
        path.setdefault(r.plan_id, []).append((r.month_no, r.phase, r.rate, r.capital))
    finals = {r.plan_id: r for r in rt.projection(geo, arrays).collect()}
    plans = {p.plan_id: p for p in geo.collect()}
    checked = 0
    for plan_id, rows in path.items():
        rows.sort()
        p = plans[plan_id]
        s, t = 12 * p.years_saving, 12 * p.years_retired
        assert [m for m, *_ in rows] == list(range(s + t))
        c = p.initial_capital
        for month_no, phase, rate, capital in rows:
            flow = (p.net_income - p.expenses) if month_no < s else -p.expenses
            c = c * (1 + rate) + flow
            assert phase == ("saving" if month_no < s else "retired")
            assert capital == pytest.approx(c, rel=1e-9, abs=1e-6)
        assert finals[plan_id].capital_after_death == pytest.approx(c, abs=1)
        checked += 1
    assert checked > 0
    assert set(path) == {k for k, v in finals.items() if v.error_code is None}


def _backtest(spark, rates, plan):
    """One plan over a made-up index with these monthly rates; null stands for a missing rate."""
    returns = spark.createDataFrame([("I", f"{2000 + i // 12}.{i % 12 + 1:02d}", i, r) for i, r in enumerate(rates)],
                                    "index_code string, month_id string, idx int, rate double")
    plans = spark.createDataFrame([plan], PLAN_COLUMNS)
    return rt.history_backtest(plans, rt.series_arrays(returns)).collect()[0]


def test_backtest_takes_the_earliest_of_equal_starts(spark):
    plan = (1, "I", None, None, None, 0, 1, 3000, 10, 1000.0, 0)
    got = _backtest(spark, [0.5, 0.01] + [0.013] * 30, plan)
    assert (got.starts, got.survived, got.worst_start) == (21, 21, "2000.02")
    got = _backtest(spark, [0.5] + [0.013] * 30, plan)
    assert (got.starts, got.worst_start) == (20, "2000.02")
    assert got.worst_capital == pytest.approx(_fold_final([0.013] * 12, 1000.0, 0, 10, 0, 12), rel=1e-12)


def test_backtest_with_gaps_and_a_month_that_loses_everything(spark):
    plan = (1, "I", None, None, None, 0, 1, 3000, 10, 1000.0, 0)
    rates = [0.01] * 5 + [-1.0] + [0.02] * 13 + [None] + [0.03] * 11
    got = _backtest(spark, rates, plan)
    finals = [_fold_final(rates[a:], 1000.0, 0, 10, 0, 12) for a in range(8)]
    assert (got.starts, got.survived) == (8, sum(c > 0 for c in finals))
    assert got.worst_capital == pytest.approx(min(finals), rel=1e-9)
    short = _backtest(spark, rates[:11], plan)
    assert (short.starts, short.survived, short.worst_start, short.worst_capital) == (0, 0, None, None)


def test_the_rates_of_both_phases_follow_each_other(spark):
    # A rate that changes when retirement begins: each phase compounds with its own.
    rates = [0.01] * 12 + [0.03] * 12
    got = _backtest(spark, rates, (1, "I", None, None, None, 1, 1, 3000, 2000, 10000.0, 0))
    assert got.starts == 1 and got.worst_capital == pytest.approx(_fold_final(rates, 10000.0, 1000, 2000, 12, 12))


def test_plans_go_on_after_months_that_lose_everything(spark):
    """Made-up returns with three total losses, also in a row and at the start."""
    rates = [-1.0, 0.02, 0.01, -1.0, -1.0] + [0.02, -0.3, 0.01] * 14 + [-1.0] + [0.05] * 9
    returns = spark.createDataFrame([("I", f"{2000 + i // 12}.{i % 12 + 1:02d}", i, r) for i, r in enumerate(rates)],
                                    "index_code string, month_id string, idx int, rate double")
    plans = [(i, "I", None, f"2000.{i % 9 + 1:02d}", None, i % 3, 1, 3000, 2990 - 70 * i, 500.0 * i, i % 4) for i in range(40)]
    arrays = rt.series_arrays(returns)
    geo = rt.plan_geometry(spark.createDataFrame(plans, PLAN_COLUMNS), arrays)
    found = {r.plan_id: r.months_saving for r in rt.min_saving_months(geo, arrays).collect()}
    path = {(r.plan_id, r.month_no): r.capital for r in rt.capital_path(geo, arrays).collect()}
    for i, _, _, _, _, years, _, income, expenses, capital, offset in plans:
        series = rates[i % 9 + offset:]
        lasts = [m for m in range(len(series) - 11) if _fold_final(series, capital, income - expenses, expenses, m, 12) > 0]
        assert found[i] == (lasts[0] if lasts else None)
        for month in range(12 * years + 12):
            capital = capital * (1 + series[month]) + (income if month < 12 * years else 0) - expenses
            assert path[i, month] == pytest.approx(capital, rel=1e-9, abs=1e-6)
    assert len(set(found.values())) > 3


def test_safe_spending_leaves_nothing_at_the_worst_start(spark):
    """Made-up returns with a total loss, a month that leaves debt and a missing rate."""
    rates = [0.02, -0.1, 0.03] * 8 + [-1.0] + [0.01, -0.2, 0.05] * 12 + [-1.5] + [0.01] * 30 + [None] + [0.02] * 20
    returns = spark.createDataFrame([("I", f"{2000 + i // 12}.{i % 12 + 1:02d}", i, r) for i, r in enumerate(rates)],
                                    "index_code string, month_id string, idx int, rate double")
    plans = [(i, "I" if i else None, None, None, None, i % 3, i % 4, 3000, 2900 + 60 * i, 40_000.0 - 9_000 * i, 0) for i in range(12)]
    got = {r.plan_id: r for r in rt.safe_spending(spark.createDataFrame(plans, PLAN_COLUMNS), rt.series_arrays(returns)).collect()}
    assert set(got) == set(range(1, 12))
    for i, _, _, _, _, saving, retired, income, expenses, capital, _ in plans[1:]:
        s, n, limits = 12 * saving, 12 * (saving + retired), []
        for a in range(len(rates) - n + 1) if retired else ():
            life = rates[a:a + n]
            if any(r is None or r < -1 for r in life):
                continue
            c, unit = capital, 0.0  # final capital is c - unit * spending
            for month, r in enumerate(life):
                c = c * (1 + r) + (income - expenses if month < s else 0)
                unit = unit * (1 + r) + (month >= s)
            limits.append((c / unit, f"{2000 + a // 12}.{a % 12 + 1:02d}"))
        assert got[i].starts == len(limits)
        if limits:
            assert got[i].safe_spending == pytest.approx(min(limits)[0], rel=1e-9, abs=1e-7)
            assert dict((m, w) for w, m in limits)[got[i].worst_start] == pytest.approx(min(limits)[0], abs=1e-6)
        else:
            assert (got[i].safe_spending, got[i].worst_start) == (None, None)
