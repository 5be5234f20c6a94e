"""Set algebra over key columns of tables, and predicates composed as columns.

Sets are duplicate-free DataFrames. Union, intersection and difference compile to
aggregations and semi or anti joins that shuffle on the key, with duplicates
folded map-side first. Membership against a universe is a left semi join and
the complement a left anti join, both with null-safe key equality.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    utc = dt.timezone.utc
    return dt.datetime(year, 1, 1, tzinfo=utc), dt.datetime(year + 1, 1, 1, tzinfo=utc)


def keys_in_period(df: DataFrame, key: str, ts_col: str, start: dt.datetime,
                   until: dt.datetime) -> DataFrame:
    """The set of ``key`` values of rows with ``start <= ts < until``."""
    return (df.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(until)))
            .select(key).distinct())


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenation by column name, keeping duplicates (a list-style append)."""
    return a.unionByName(b)


def set_distinct(df: DataFrame) -> DataFrame:
    return df.distinct()


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    return union_all(a, b).distinct()


def set_add(a: DataFrame, element: Column) -> DataFrame:
    """The set with one more element (the element gets the set's single column name)."""
    name = a.columns[0]
    return set_union(a, a.sparkSession.range(1).select(element.alias(name)))


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def set_except(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [left[k].eqNullSafe(right[k]) for k in keys])


def members(universe: DataFrame, s: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the universe whose key is in the set (each universe row at most once)."""
    return universe.join(s, _null_safe_on(universe, s, keys), "left_semi")


def complement(universe: DataFrame, s: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the universe whose key is not in the set."""
    return universe.join(s, _null_safe_on(universe, s, keys), "left_anti")


def holds(p: Column) -> Column:
    """A predicate where unknown (null) counts as false."""
    return F.coalesce(p, F.lit(False))


def any_of(*ps: Column) -> Column:
    return reduce(lambda x, y: x | y, [holds(p) for p in ps])


def all_of(*ps: Column) -> Column:
    return reduce(lambda x, y: x & y, [holds(p) for p in ps])


def negate(p: Column) -> Column:
    return ~holds(p)


def and_not(p: Column, q: Column) -> Column:
    return all_of(p, negate(q))


def flat_map_distinct(df: DataFrame, key_cols: list[str], values: Column, name: str) -> DataFrame:
    """One row per (key, distinct produced value): a set-style flatMap."""
    return (df.select(*key_cols, F.explode(F.array_distinct(values)).alias(name))
            .distinct())


def flat_map_sequence(df: DataFrame, key: str, day: Column, order: list[str], values: Column,
                      name: str) -> DataFrame:
    """One row per produced value with its place ``pos`` among the values of its key: a list-style
    flatMap, which keeps order and repeats. Rows of a key come by ``order``, which must begin with the
    time that ``day`` is taken from.

    Values are placed within each day, and only the days' totals are summed along a key, so one
    key that holds most rows is still placed by many tasks.
    """
    rows = df.withColumn("_values", values).withColumn("_day", day).where(F.size("_values") > 0)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    in_day = before(Window.partitionBy(key, "_day").orderBy(*order))
    days = rows.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_d")).agg(F.sum(F.size("_values")).alias("_n"))
    starts = days.withColumn("_start", F.coalesce(F.sum("_n").over(before(Window.partitionBy("_key").orderBy("_d"))), F.lit(0)))
    placed = (rows.withColumn("_before", F.coalesce(F.sum(F.size("_values")).over(in_day), F.lit(0)))
              .join(starts, F.col(key).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_d"))))
    return placed.select(*df.columns, "_start", "_before", F.posexplode("_values").alias("_i", name)).select(
        *df.columns, (F.col("_start") + F.col("_before") + F.col("_i")).cast("int").alias("pos"), name)
