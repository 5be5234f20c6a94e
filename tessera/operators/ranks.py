"""Running totals in value order, computed without a single-task global sort.

Exact quantiles and rank-sum ROC areas need cumulative counts over values in
ascending order. A window with no partition would pull every row into one
task; instead, values are split into contiguous ranges at approximate quantile
boundaries, each range is ordered in its own task, and a small table of range
totals (one row per range) supplies each range's starting offset. Quantiles need
only the few ranges that hold a wanted rank; the others are counted but never ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranged(values: DataFrame, order_col: str, group_cols: list[str], ranges: int | None = None) -> DataFrame:
    """``values`` with ``_range``, the number of approximate quantile boundaries below each."""
    ranges = ranges or max(2, int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = values.groupBy(*group_cols).agg(
        F.percentile_approx(order_col, probs, 10_000).alias("_bounds"))
    if group_cols:
        with_bounds = values.join(bounds, group_cols)
    else:
        with_bounds = values.crossJoin(F.broadcast(bounds))  # a single row of bounds
    rng = F.size(F.filter("_bounds", lambda b: b < F.col(order_col)))
    return with_bounds.withColumn("_range", rng).drop("_bounds")


def _range_totals(ranged: DataFrame, weight_cols: list[str], group_cols: list[str]) -> DataFrame:
    """One row per range: ``_t_<w>``, the sum of ``w`` in it, and ``_o_<w>``, that in all ranges before."""
    totals = ranged.groupBy(*group_cols, "_range").agg(
        *[F.sum(w).alias(f"_t_{w}") for w in weight_cols])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    return totals.select("*", *[F.coalesce(F.sum(f"_t_{w}").over(before), F.lit(0)).alias(f"_o_{w}") for w in weight_cols])


def _inside(order_col: str, group_cols: list[str]) -> Window:
    return Window.partitionBy(*group_cols, "_range").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)


def running_totals(values: DataFrame, order_col: str, weight_cols: list[str],
                   group_cols: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``cum_<w>``: the sum of ``w`` over rows with order value <= this row's.

    ``values`` should hold one row per distinct (group, order value), e.g. the
    output of a groupBy-count; a value repeated on many input rows is then a
    single row, so a hot value cannot overload a range. Rows with equal order
    values in one group get the same totals.
    """
    group_cols = list(group_cols or [])
    ranged = _ranged(values, order_col, group_cols, ranges)
    offsets = _range_totals(ranged, weight_cols, group_cols).drop(*[f"_t_{w}" for w in weight_cols])
    out = ranged.join(offsets, group_cols + ["_range"])
    for w in weight_cols:
        out = out.withColumn(f"cum_{w}", F.col(f"_o_{w}") + F.sum(w).over(_inside(order_col, group_cols)))
    return out.drop("_range", *[f"_o_{w}" for w in weight_cols])


def wanted_ranges(ranged: DataFrame, probs: list[float], group_cols: list[str]) -> DataFrame:
    """``_range, _o__c, _n``: the ranges of counted values (``_c``) that hold the rank of a quantile, with the
    number of values before them and in all."""
    totals = _range_totals(ranged, ["_c"], group_cols).withColumn("_n", F.sum("_t__c").over(Window.partitionBy(*group_cols)))
    first, last = F.col("_o__c"), F.col("_o__c") + F.col("_t__c")
    holds = F.exists(F.array(*map(F.lit, probs)), lambda q: (q * F.col("_n") <= last) & ((q * F.col("_n") > first) | (first == 0)))
    return totals.where(holds).drop("_t__c")


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float],
                    group_cols: list[str] | None = None) -> DataFrame:
    """For each q, the smallest value v with at least q * n values <= v (n non-null values)."""
    group_cols = list(group_cols or [])
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    ranged = _ranged(counts, value_col, group_cols)
    wanted = wanted_ranges(ranged, probs, group_cols)
    if not group_cols:
        wanted = F.broadcast(wanted)  # at most one range for each quantile
    cum = ranged.join(wanted, group_cols + ["_range"]).withColumn(
        "_cum", F.col("_o__c") + F.sum("_c").over(_inside(value_col, group_cols)))
    return cum.groupBy(*group_cols).agg(*[
        F.min(F.when(F.col("_cum") >= F.col("_n") * F.lit(q), F.col(value_col))).alias(f"q{i}") for i, q in enumerate(probs)])


def rank_sum_auc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """ROC area from raw scores: the share of (positive, negative) pairs ordered
    correctly, ties counting half. One row, column ``auc_roc``; label 1 is positive."""
    per_score = df.groupBy(score_col).agg(
        F.sum((F.col(label_col) == 1).cast("long")).alias("pos"),
        F.sum((F.col(label_col) != 1).cast("long")).alias("neg"))
    cum = running_totals(per_score, score_col, ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.agg(
        F.sum(F.col("pos") * (below + F.col("neg") * 0.5)).alias("wins"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return agg.select(
        F.when((F.col("p") > 0) & (F.col("n") > 0),
               F.col("wins") / (F.col("p").cast("double") * F.col("n"))).alias("auc_roc"))
