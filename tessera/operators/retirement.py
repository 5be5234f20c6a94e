"""Savings plans over historical returns: slices, rate lookups, errors, projected
capital and the minimum number of saving months.

Layout. Each index series becomes one row of arrays (dense by month, null where
a month has no rate) plus prefix arrays of growth factors. That table has one
row per index and a few thousand doubles per row, bounded by the months of
history, and is broadcast to the plans behind a row-count check. Each plan then
reads its own slice positions from those arrays, so no plan-by-month table is
shuffled and a heavily used index causes no skew.

Compounding. ``c = c * (1 + r) + income - expenses`` is applied in month order
with ``aggregate`` over the plan's rate slice, exactly as written (interest
first, then the cash flow). The minimum-saving search evaluates each candidate
month count in O(1) from prefix products G and sums H of 1/G:
capital after months [a, b) from c_a with flow s is G_b * (c_a / G_a + s * (H_b - H_a)).
A month that loses everything leaves just its own cash flow, so both start afresh behind it.
Fixed-rate plans use the closed form with a bisection, since capital then
grows monotonically with the number of saving months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timecols import month_id_of, month_number
from tessera.operators.common import evaluate_once
from tessera.operators.joins import join_small

MAX_SEARCH_MONTHS = 12_000
MORE_EXPENSES_THAN_INCOME = "MORE_EXPENSES_THAN_INCOME"
NO_RATE = "NO_RATE"
MONTH_OUT_OF_BOUNDS = "MONTH_OUT_OF_BOUNDS"
MONTH_MISSING = "MONTH_MISSING"
UNREACHABLE = "UNREACHABLE"


def series_arrays(returns: DataFrame) -> DataFrame:
    """One row per index of arrays indexed by idx (0 .. ``max_idx``), plus ``base``
    (the month number of idx 0):

    - ``rates``: the rate, null for a gap or a null rate; ``present``: a return row exists;
    - ``next_gap``: the first idx at or after this one without a rate (``max_idx + 1`` if none);
    - ``next_debt``: the same for months with a rate below -1, which turn capital into debt;
    - ``last_present``: the last idx at or before this one with a return row;
    - ``fresh``, ``g``, ``h`` (one longer): the idx behind the last total loss (a rate of -1)
      before this one, 0 if there was none; prefix products of ``1 + rate`` from there on (a
      missing rate counts as 0) with ``g[0] = 1``; and running sums of ``1 / g`` with ``h[0] = 0``.

    The grid is one row per index and month, so every step is bounded by the months of
    history of one index; the arrays are assembled per index in month order.
    """
    per_month = returns.withColumn("mnum", month_number(F.col("month_id")))
    packed = per_month.groupBy("index_code").agg(
        (F.min("mnum") - F.min("idx")).alias("base"), F.max("idx").alias("max_idx"),
        F.map_from_entries(F.collect_list(F.struct("idx", "rate"))).alias("m"))
    grid = F.sequence(F.lit(0), F.col("max_idx"))
    dense = packed.select(
        "index_code", "base", "max_idx",
        F.arrays_zip(F.transform(grid, lambda i: F.try_element_at(F.col("m"), i)).alias("rate"),
                     F.transform(grid, lambda i: F.map_contains_key(F.col("m"), i)).alias("present"))
        .alias("z"))
    cells = dense.select("index_code", "base", "max_idx", F.posexplode("z").alias("idx", "v")) \
        .select("index_code", "base", "max_idx", "idx", "v.rate", "v.present")
    upto = Window.partitionBy("index_code").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    # "From here to the end" as a growing frame in reverse order (linear, not quadratic).
    onward = Window.partitionBy("index_code").orderBy(F.desc("idx")).rowsBetween(
        Window.unboundedPreceding, 0)
    lost = F.coalesce(F.col("rate") == -1, F.lit(False))
    factor = F.when(lost, 1.0).otherwise(F.lit(1.0) + F.coalesce(F.col("rate"), F.lit(0.0)))
    since_loss = Window.partitionBy("index_code", "fresh").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    scanned = (cells
               .withColumn("next_gap", F.coalesce(F.min(F.when(F.col("rate").isNull(), F.col("idx")))
                                                  .over(onward), F.col("max_idx") + 1))
               .withColumn("next_debt", F.coalesce(F.min(F.when(F.col("rate") < -1, F.col("idx")))
                                                   .over(onward), F.col("max_idx") + 1))
               .withColumn("last_present", F.max(F.when(F.col("present"), F.col("idx"))).over(upto))
               .withColumn("fresh", F.coalesce(F.max(F.when(lost, F.col("idx") + 1)).over(upto), F.lit(0)))
               .withColumn("g", F.product(factor).over(since_loss)))
    scanned = scanned.withColumn("h", F.sum(F.lit(1.0) / F.col("g")).over(upto))
    cell = F.struct("idx", "rate", "present", "next_gap", "next_debt", "last_present", "fresh", "g", "h")
    packed = scanned.groupBy("index_code", "base", "max_idx").agg(
        F.sort_array(F.collect_list(cell)).alias("c"))

    def field(name):
        return F.transform("c", lambda x: x[name])

    return packed.select(
        "index_code", "base", "max_idx",
        field("rate").alias("rates"), field("present").alias("present"),
        field("next_gap").cast("array<int>").alias("next_gap"),
        field("next_debt").cast("array<int>").alias("next_debt"),
        field("last_present").cast("array<int>").alias("last_present"),
        F.concat(F.array(F.lit(0)), field("fresh")).cast("array<int>").alias("fresh"),
        F.concat(F.array(F.lit(1.0)), field("g")).alias("g"),
        F.concat(F.array(F.lit(0.0)), field("h")).alias("h"))


def _final_capital(start: Column, retired: Column, end: Column) -> Column:
    """Capital of an index plan that saves in the months from ``start`` on, retires at ``retired`` and stops
    at ``end``, in constant time from the prefix arrays."""
    at = lambda arr, pos: F.get(F.col(arr), pos)
    saved, spent = (F.col("net_income") - F.col("expenses")).cast("double"), F.col("expenses").cast("double")
    fresh = at("fresh", end)
    capital = F.when(fresh <= start, F.col("initial_capital")).when(fresh <= retired, saved).otherwise(-spent)
    start, turn = F.greatest(start, fresh), F.greatest(retired, fresh)
    return at("g", end) * (capital / at("g", start) + saved * (at("h", turn) - at("h", start))
                           - spent * (at("h", end) - at("h", turn)))


def _at(arr: str, pos: Column) -> Column:
    """0-based array element, null outside the array."""
    return F.when((pos >= 0) & (pos < F.size(arr)), F.try_element_at(F.col(arr), pos + 1))


def plan_geometry(plans: DataFrame, arrays: DataFrame) -> DataFrame:
    """Plans with their slice bounds and how many months they can read.

    Adds ``kind`` ('index', 'fixed' or 'none'), ``start`` (series idx of slice
    month 0, null when the slice is empty), ``last`` (last slice index, -1 when
    empty), ``avail`` (consecutive months with a rate from ``month_offset`` on;
    null for fixed rates, which never run out) and ``monthly`` (the fixed
    monthly rate). Each is a constant-time lookup in the index's arrays.
    """
    lookup = arrays.select("index_code", "base", "max_idx", "present", "next_gap", "last_present")
    joined = join_small(plans, lookup, "index_code", "left")
    s = month_number(F.col("from_month")) - F.col("base")
    start_ok = F.coalesce(s.between(0, F.col("max_idx")) & _at("present", s), F.lit(False))
    u = month_number(F.col("until_month")) - F.col("base")
    # The slice ends at the first row at or after its start whose month is until_month,
    # so equal bounds give an empty slice; an earlier or absent until_month is ignored.
    end_ok = F.coalesce((u >= s) & (u <= F.col("max_idx")) & _at("present", u), F.lit(False))
    start = F.when(start_ok & ~(end_ok & (u == s)), s)
    end_excl = F.when(end_ok, u).otherwise(F.col("max_idx") + 1)
    bounded = (joined.withColumn("start", start.cast("int"))
               .withColumn("last", F.when(F.col("start").isNotNull(),
                                          _at("last_present", end_excl - 1) - F.col("start"))
                           .otherwise(F.lit(-1)).cast("int")))
    o = F.col("month_offset")
    first = F.col("start") + o
    no_run = F.col("start").isNull() | (o < 0) | (o > F.col("last"))
    avail = F.when(no_run, F.lit(0)).otherwise(
        F.least(_at("next_gap", first), F.col("start") + F.col("last") + 1) - first)
    kind = (F.when(F.col("index_code").isNotNull(), "index")
            .when(F.col("annual_rate").isNotNull(), "fixed").otherwise("none"))
    index_only = F.col("index_code").isNotNull()
    return bounded.select(
        *plans.columns, kind.alias("kind"),
        F.when(index_only, F.col("start")).alias("start"),
        F.when(index_only, F.col("last")).alias("last"),
        F.when(index_only, avail).cast("int").alias("avail"),
        F.when(index_only, F.col("base")).alias("base"),
        (F.col("annual_rate") / F.lit(12.0)).alias("monthly"))


def with_series(geo: DataFrame, arrays: DataFrame, columns: list[str]) -> DataFrame:
    """Attach the named per-index arrays to index plans (null for other plans)."""
    wanted = arrays.select("index_code", *columns)
    return join_small(geo, wanted, "index_code", "left")


def _month_error(needed: Column) -> tuple[Column, Column, Column]:
    """Error code, month and last index when an index plan needs ``needed`` months."""
    short = (F.col("kind") == "index") & (F.col("avail") < needed)
    month = F.col("month_offset") + F.col("avail")
    code = F.when(short, F.when(month > F.col("last"), MONTH_OUT_OF_BOUNDS).otherwise(MONTH_MISSING))
    return code, F.when(short, month), F.when(short, F.col("last"))


def slice_rows(geo: DataFrame, arrays: DataFrame) -> DataFrame:
    """``plan_id, slice_idx, month_id, rate``: every month of each plan's slice."""
    idx = with_series(geo.where((F.col("kind") == "index") & F.col("start").isNotNull()),
                      arrays, ["rates", "present"])
    span = F.slice(F.arrays_zip("rates", "present"), F.col("start") + 1, F.col("last") + 1)
    rows = idx.select("plan_id", "start", "base", F.posexplode(span).alias("slice_idx", "v"))
    return rows.where(F.col("v.present")).select(
        "plan_id", F.col("slice_idx").cast("int").alias("slice_idx"),
        month_id_of(F.col("base") + F.col("start") + F.col("slice_idx")).alias("month_id"),
        F.col("v.rates").alias("rate"))


def monthly_rates(geo: DataFrame, arrays: DataFrame) -> DataFrame:
    """``plan_id, month_no, rate`` for each month of the plan's life up to its first gap."""
    n = F.lit(12) * (F.col("years_saving") + F.col("years_retired"))
    idx = (with_series(geo.where(F.col("kind") == "index"), arrays, ["rates"])
           .withColumn("cnt", F.least(n, F.col("avail"))))
    idx_rows = idx.where(F.col("cnt") > 0).select(
        "plan_id", F.posexplode(F.slice("rates", F.col("start") + F.col("month_offset") + 1,
                                        F.col("cnt"))).alias("month_no", "rate"))
    fixed = geo.where((F.col("kind") == "fixed") & (n > 0))
    fixed_rows = fixed.select("plan_id", "monthly",
                              F.explode(F.sequence(F.lit(0), n - 1)).alias("month_no")) \
        .select("plan_id", "month_no", F.col("monthly").alias("rate"))
    return idx_rows.unionByName(fixed_rows).select(
        "plan_id", F.col("month_no").cast("int").alias("month_no"), "rate")


def validation_errors(geo: DataFrame) -> DataFrame:
    """One row per plan and reason it cannot be projected or searched."""
    n = F.lit(12) * (F.col("years_saving") + F.col("years_retired"))
    code, month, last = _month_error(n)
    null_int = F.lit(None).cast("int")
    reasons = F.array(
        F.when(F.col("net_income") <= F.col("expenses"),
               F.struct(F.lit(MORE_EXPENSES_THAN_INCOME).alias("error_code"),
                        null_int.alias("error_month"), null_int.alias("error_max"))),
        F.when(F.col("kind") == "none",
               F.struct(F.lit(NO_RATE).alias("error_code"), null_int.alias("error_month"),
                        null_int.alias("error_max"))),
        F.when(code.isNotNull(),
               F.struct(code.alias("error_code"), month.cast("int").alias("error_month"),
                        last.cast("int").alias("error_max"))),
    )
    return (geo.select("plan_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("r"))
            .select("plan_id", "r.error_code", "r.error_month", "r.error_max"))


def _rates_for(first_month: Column, count: Column) -> Column:
    """The plan's monthly rates for months [first_month, first_month + count)."""
    return F.when(F.col("kind") == "fixed", F.array_repeat(F.col("monthly"), count)).otherwise(
        F.slice(F.col("rates"), F.col("start") + F.col("month_offset") + first_month + 1, count))


def _fold(rates: Column, initial: Column, income: Column, expenses: Column) -> Column:
    return F.aggregate(rates, initial, lambda c, r: c * (F.lit(1.0) + r) + income - expenses)


def future_capital(geo: DataFrame, arrays: DataFrame) -> DataFrame:
    """Capital at the end of the saving phase, unrounded, or the reason it is missing."""
    geo = with_series(geo, arrays, ["rates"])
    s = F.lit(12) * F.col("years_saving")
    code, _, _ = _month_error(s)
    err = (F.when(s == 0, F.lit(None))
           .when(F.col("kind") == "none", F.lit(NO_RATE))
           .otherwise(code))
    cap = F.when(s == 0, F.col("initial_capital")).when(err.isNull(), _fold(
        _rates_for(F.lit(0), s), F.col("initial_capital"), F.col("net_income"), F.col("expenses")))
    return geo.select("plan_id", s.cast("int").alias("months"), cap.alias("capital"),
                      err.alias("error_code"))


def round_half_up(x: Column) -> Column:
    """Nearest integer, halves towards positive infinity; null when not representable."""
    finite = ~F.isnan(x) & (F.abs(x) < F.lit(9.2e18))
    return F.when(finite, F.floor(x + F.lit(0.5)).cast("bigint"))


def positive(x: Column) -> Column:
    """Strictly above zero (Spark orders NaN above every number, so exclude it)."""
    return (x > 0) & ~F.isnan(x)


def projection(geo: DataFrame, arrays: DataFrame) -> DataFrame:
    """Capital at retirement and at the end of retirement (rounded), or an error."""
    geo = with_series(geo, arrays, ["rates"])
    s = F.lit(12) * F.col("years_saving")
    t = F.lit(12) * F.col("years_retired")
    code, month, last = _month_error(s + t)
    err = F.when(F.col("kind") == "none", F.lit(NO_RATE)).otherwise(code)
    c1 = _fold(_rates_for(F.lit(0), s), F.col("initial_capital"), F.col("net_income"),
               F.col("expenses"))
    c2 = _fold(_rates_for(s, t), F.col("c1"), F.lit(0), F.col("expenses"))
    ok = F.col("err").isNull()
    staged = evaluate_once(geo.withColumn("err", err).withColumn("err_month", month)
                           .withColumn("err_max", last).withColumn("c1", F.when(ok, c1)))
    return (staged.withColumn("c2", F.when(ok, c2))
            .select("plan_id", round_half_up(F.col("c1")).alias("capital_at_retirement"),
                    round_half_up(F.col("c2")).alias("capital_after_death"),
                    F.col("err").alias("error_code"),
                    F.col("err_month").cast("int").alias("error_month"),
                    F.col("err_max").cast("int").alias("error_max")))


def _fixed_final(m: Column) -> Column:
    """Final capital of a fixed-rate plan saving m months (closed form)."""
    r, c0 = F.col("monthly"), F.col("initial_capital")
    flow = (F.col("net_income") - F.col("expenses")).cast("double")
    e = F.col("expenses").cast("double")
    t = (F.lit(12) * F.col("years_retired")).cast("double")
    q = F.lit(1.0) + r
    qm, qt = F.pow(q, m.cast("double")), F.pow(q, t)
    general = qt * (qm * c0 + flow * (qm - 1.0) / r) - e * (qt - 1.0) / r
    flat = c0 + flow * m - e * t
    return F.when(r == 0, flat).otherwise(general)


def _fixed_search() -> Column:
    """Smallest m in [0, MAX] with positive final capital, or null (fixed rates)."""
    top = MAX_SEARCH_MONTHS
    r, c0 = F.col("monthly"), F.col("initial_capital")
    flow = F.col("net_income") - F.col("expenses")
    init = F.struct(F.lit(-1).alias("lo"), F.lit(top + 1).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        done = acc["hi"] - acc["lo"] <= 1
        up = positive(_fixed_final(mid))
        return F.when(done, acc).otherwise(F.when(
            up, F.struct(acc["lo"].alias("lo"), mid.alias("hi"))).otherwise(
            F.struct(mid.alias("lo"), acc["hi"].alias("hi"))))

    bisect = F.aggregate(F.sequence(F.lit(1), F.lit(16)), init, step, lambda acc: acc["hi"])
    increasing = (r > -1) & (r * c0 + flow > 0)
    flat_or_falling = (r > -1) & ~(r * c0 + flow > 0)
    scan = F.array_position(F.transform(F.sequence(F.lit(0), F.lit(top)),
                                        lambda m: positive(_fixed_final(m))), True) - 1
    found = (F.when(increasing, bisect)
             .when(flat_or_falling, F.when(positive(_fixed_final(F.lit(0))), F.lit(0)))
             .otherwise(scan))
    return F.when((found >= 0) & (found <= top), found)


def _index_search() -> Column:
    """1 + the smallest feasible m with positive final capital (prefix arrays), or 0."""
    t = F.lit(12) * F.col("years_retired")
    a = F.col("start") + F.col("month_offset")
    top = F.least(F.lit(MAX_SEARCH_MONTHS), F.col("avail") - t)
    candidates = F.when(top >= 0, F.sequence(F.lit(0), top)).otherwise(F.array().cast("array<int>"))
    return F.array_position(F.transform(candidates, lambda m: positive(_final_capital(a, a + m, a + m + t))), True)


def min_saving_months(geo: DataFrame, arrays: DataFrame) -> DataFrame:
    """First number of saving months that leaves strictly positive capital at the end."""
    geo = with_series(geo, arrays, ["fresh", "g", "h"])
    t = F.lit(12) * F.col("years_retired")
    losing = F.col("net_income") <= F.col("expenses")
    found = (F.when(losing, F.lit(None)).when(F.col("kind") == "fixed", _fixed_search())
             .when(F.col("kind") == "index", _index_search()))
    searched = evaluate_once(geo.select("plan_id", "net_income", "expenses", "years_retired", "month_offset", "kind", "avail",
                                        "last", found.alias("found")))
    fixed_m = F.col("found")
    index_m = F.when(F.col("found") > 0, F.col("found") - 1)
    m_err = F.col("avail") - t + 1
    idx_month = F.col("month_offset") + F.col("avail")
    idx_code = F.when(idx_month > F.col("last"), MONTH_OUT_OF_BOUNDS).otherwise(MONTH_MISSING)
    idx_unreachable = m_err > MAX_SEARCH_MONTHS
    months = (F.when(losing, F.lit(None))
              .when(F.col("kind") == "fixed", fixed_m)
              .when(F.col("kind") == "index", index_m))
    code = (F.when(losing, F.lit(MORE_EXPENSES_THAN_INCOME))
            .when(F.col("kind") == "none", F.lit(NO_RATE))
            .when(F.col("m").isNotNull(), F.lit(None))
            .when(F.col("kind") == "fixed", F.lit(UNREACHABLE))
            .when(idx_unreachable, F.lit(UNREACHABLE))
            .otherwise(idx_code))
    month_err = F.col("code").isin(MONTH_OUT_OF_BOUNDS, MONTH_MISSING)
    return (searched.withColumn("m", months).withColumn("code", code)
            .select("plan_id", F.col("m").cast("int").alias("months_saving"),
                    F.col("code").alias("error_code"),
                    F.when(month_err, idx_month).cast("int").alias("error_month"),
                    F.when(month_err, F.col("last")).cast("int").alias("error_max")))


def capital_path(geo: DataFrame, arrays: DataFrame) -> DataFrame:
    """``plan_id, month_no, phase, rate, capital``: capital after every month of each plan
    that can be projected (saving months first, then retirement months).

    The recurrence ``c = c * (1 + r) + flow`` is linear, so with running products
    G of ``1 + r`` the capital after month k is ``G_k * (c_0 + sum of flow_j / G_j)``
    over the months so far. After a month that loses everything, which leaves its own flow,
    products and sums start afresh. Both run in windows bounded by a plan's months.
    """
    s = F.lit(12) * F.col("years_saving")
    t = F.lit(12) * F.col("years_retired")
    code, _, _ = _month_error(s + t)
    ok = (F.col("kind") != "none") & code.isNull()
    months = (with_series(geo, arrays, ["rates"]).where(ok)
              .select("plan_id", "initial_capital", "net_income", "expenses",
                      s.alias("s"), F.posexplode(_rates_for(F.lit(0), s + t)).alias("month_no", "rate")))
    flow = F.when(F.col("month_no") < F.col("s"), F.col("net_income") - F.col("expenses")) \
        .otherwise(-F.col("expenses")).cast("double")
    upto = Window.partitionBy("plan_id").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    lost = F.col("rate") == -1
    since_loss = Window.partitionBy("plan_id", "loss").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    grown = months.withColumn("flow", flow) \
        .withColumn("loss", F.coalesce(F.max(F.when(lost, F.col("month_no"))).over(upto), F.lit(-1))) \
        .withColumn("g", F.product(F.when(lost, 1.0).otherwise(F.lit(1.0) + F.col("rate"))).over(since_loss))
    path = grown.withColumn("acc", F.sum(F.col("flow") / F.col("g")).over(since_loss)
                            + F.when(F.col("loss") < 0, F.col("initial_capital")).otherwise(0))
    return path.select(
        "plan_id", F.col("month_no").cast("int").alias("month_no"),
        F.when(F.col("month_no") < F.col("s"), "saving").otherwise("retired").alias("phase"),
        "rate", (F.col("g") * F.col("acc")).alias("capital"))


def history_backtest(plans: DataFrame, arrays: DataFrame) -> DataFrame:
    """``plan_id, starts, survived, worst_start, worst_capital`` of each plan with an index: from how many
    months of the index's history the plan could start, from how many of them its money lasts, and the
    start with the lowest final capital (the earliest of equal ones).

    All starts are compared by prefix products, in constant time each. Only those that come as near to
    the lowest capital as rounding could explain are then projected month by month.
    """
    s = F.lit(12) * F.col("years_saving")
    n = s + F.lit(12) * F.col("years_retired")
    plan = ["plan_id", "base", "initial_capital", "net_income", "expenses", "s", "n", "rates", "starts"]
    series = arrays.select("index_code", "base", "max_idx", "rates", "next_gap", "fresh", "g", "h")
    lives = join_small(plans.where(F.col("index_code").isNotNull()), series, "index_code", "left") \
        .withColumn("s", s).withColumn("n", n)
    top = F.col("max_idx") + 1 - F.col("n")
    starts = F.when(top >= 0, F.filter(F.sequence(F.lit(0), top), lambda a: F.get("next_gap", a) - a >= F.col("n")))
    lives = evaluate_once(lives.withColumn("starts", F.coalesce(starts, F.array().cast("array<int>")))
                          .select(*plan, "fresh", "g", "h"))

    def projected(a: Column) -> Column:
        saved = _fold(F.slice("rates", a + 1, F.col("s")), F.col("initial_capital"), F.col("net_income"), F.col("expenses"))
        return _fold(F.slice("rates", a + F.col("s") + 1, F.col("n") - F.col("s")), saved, F.lit(0), F.col("expenses"))

    final = lambda a: _final_capital(a, a + F.col("s"), a + F.col("n"))
    tried = evaluate_once(lives.withColumn("finals", F.transform("starts", final)).select(*plan, "finals"))
    lowest = F.array_min("finals")
    tried = evaluate_once(tried.withColumn("limit", lowest + 0.01 + F.abs(lowest) * 1e-9))
    near = F.filter(F.arrays_zip("starts", "finals"), lambda x: x["finals"] <= F.col("limit"))
    worst = F.array_min(F.transform(near, lambda x: F.struct(projected(x["starts"]).alias("capital"), x["starts"].alias("at"))))
    found = evaluate_once(tried.select(
        "plan_id", "base", F.size("starts").alias("starts"), F.size(F.filter("finals", positive)).alias("survived"),
        worst.alias("worst")))
    start = F.when(F.col("worst").isNotNull(), month_id_of(F.col("base") + F.col("worst.at")))
    return found.select("plan_id", "starts", "survived", start.alias("worst_start"), F.col("worst.capital").alias("worst_capital"))


def safe_spending(plans: DataFrame, arrays: DataFrame) -> DataFrame:
    """``plan_id, starts, safe_spending, worst_start`` of each plan with an index: the highest monthly spending
    in retirement that would have lasted from every month of the index's history in which the plan could
    start, and the start that allows no more (the earliest of equal ones).

    Final capital falls in a straight line with spending, so each start's limit is the capital that its savings
    leave without spending, over what a unit spent every month would take; both are read from the prefix
    arrays. Spending that begins behind a total loss has nothing to live on: its limit is 0. Starts that meet
    a rate below -1 don't count."""
    s, t = F.lit(12) * F.col("years_saving"), F.lit(12) * F.col("years_retired")
    series = arrays.select("index_code", "base", "max_idx", "next_gap", "next_debt", "fresh", "g", "h")
    lives = join_small(plans.where(F.col("index_code").isNotNull()), series, "index_code", "left")
    top = F.col("max_idx") + 1 - s - t
    lasts = lambda a: F.least(F.get("next_gap", a), F.get("next_debt", a)) - a >= s + t
    starts = F.when((top >= 0) & (t > 0), F.filter(F.sequence(F.lit(0), top), lasts))
    lives = evaluate_once(lives.select("plan_id", "base", "initial_capital", "net_income", "expenses", s.alias("s"), (s + t).alias("n"),
                                       "fresh", "g", "h", F.coalesce(starts, F.array().cast("array<int>")).alias("starts")))

    def limit(a: Column) -> Column:
        retired, end = a + F.col("s"), a + F.col("n")
        fresh, saved = F.get("fresh", end), (F.col("net_income") - F.col("expenses")).cast("double")
        first = F.greatest(a, fresh)
        held = F.when(fresh <= a, F.col("initial_capital")).otherwise(saved) / F.get("g", first) \
            + saved * (F.get("h", retired) - F.get("h", first))
        return F.when(fresh > retired, 0.0).otherwise(held / (F.get("h", end) - F.get("h", retired)))

    worst = F.array_min(F.transform("starts", lambda a: F.struct(limit(a).alias("spending"), a.alias("at"))))
    found = evaluate_once(lives.select("plan_id", "base", F.size("starts").alias("starts"), worst.alias("worst")))
    start = F.when(F.col("worst").isNotNull(), month_id_of(F.col("base") + F.col("worst.at")))
    return found.select("plan_id", "starts", F.col("worst.spending").alias("safe_spending"), start.alias("worst_start"))
