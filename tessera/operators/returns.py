"""Monthly real returns of stock indexes and calendar gaps in their series.

Equity and inflation rows are paired by region and month id (never by file
position). Each index series is ordered within its own window partition; a
series is bounded by its number of months, so even the most used index is a
small partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timecols import month_id_of, month_number


def unique_equity(equity: DataFrame) -> DataFrame:
    """One row per (index, month); rows equal in those keys are copies."""
    return equity.dropDuplicates(["index_code", "month_id"])


def unique_cpi(cpi: DataFrame) -> DataFrame:
    return cpi.dropDuplicates(["region_code", "month_id"])


def real_returns(equity: DataFrame, cpi: DataFrame) -> DataFrame:
    """``index_code, month_id, idx, rate``: dividend-adjusted growth minus inflation growth.

    A month gives a rate only when it and the previous calendar month have both
    an equity and an inflation row. ``idx`` counts calendar months from the
    index's first rate month, so a gap leaves a hole in ``idx``.
    """
    e = unique_equity(equity).withColumn("mnum", month_number(F.col("month_id")))
    c = unique_cpi(cpi).select("region_code", "month_id", "cpi")
    both = e.join(c, ["region_code", "month_id"]).where(F.col("mnum").isNotNull())
    w = Window.partitionBy("index_code").orderBy("mnum")
    prev = F.lag(F.struct("mnum", "level", "cpi")).over(w)
    paired = both.withColumn("prev", prev).where(F.col("prev.mnum") == F.col("mnum") - 1)
    growth = F.try_divide(F.col("level") + F.col("annual_dividend") / F.lit(12.0), F.col("prev.level"))
    inflation = F.try_divide(F.col("cpi"), F.col("prev.cpi"))
    first = F.min("mnum").over(Window.partitionBy("index_code"))
    return paired.select(
        "index_code", "month_id",
        (F.col("mnum") - first).cast("int").alias("idx"),
        (growth - inflation).alias("rate"),
    )


def month_gaps(equity: DataFrame, cpi: DataFrame) -> DataFrame:
    """Calendar months inside each index's equity span missing from its equity or
    its region's inflation series."""
    e = unique_equity(equity).withColumn("mnum", month_number(F.col("month_id"))) \
        .where(F.col("mnum").isNotNull())
    spans = e.groupBy("index_code").agg(F.min("mnum").alias("lo"), F.max("mnum").alias("hi"),
                                        F.min("region_code").alias("region_code"))
    months = spans.select("index_code", "region_code",
                          F.explode(F.sequence("lo", "hi")).alias("mnum"))
    have_equity = e.select("index_code", "mnum")
    have_cpi = (unique_cpi(cpi).withColumn("mnum", month_number(F.col("month_id")))
                .select("region_code", "mnum"))
    missing_equity = (months.join(have_equity, ["index_code", "mnum"], "left_anti")
                      .withColumn("missing_in", F.lit("equity")))
    missing_cpi = (months.join(have_cpi, ["region_code", "mnum"], "left_anti")
                   .withColumn("missing_in", F.lit("cpi")))
    return missing_equity.unionByName(missing_cpi).select(
        "index_code", month_id_of(F.col("mnum")).alias("month_id"), "missing_in", "region_code")
