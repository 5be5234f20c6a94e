"""Prices of one market seen from another: hourly changes of pairs, and venue trades against live quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Age in seconds up to which a live trade is a quote.
MAX_QUOTE_AGE = 3600
_HOUR = 3600


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / _HOUR)


def hourly_changes(trades: DataFrame) -> DataFrame:
    """``pair, hour, change``: the relative change of a pair's last price (pair, tid, timestamp, price) over
    each full hour, up to the last full hour of the table. An hour without trades keeps the price.

    Trades are first folded to one price per pair and hour, so a busy pair costs no more than a quiet one."""
    last = trades.groupBy("pair", _hour("timestamp").alias("hour")).agg(
        F.max(F.struct("timestamp", "tid", "price"))["price"].alias("price"))
    end = last.agg(F.max("hour").alias("end"))
    by_hour = Window.partitionBy("pair").orderBy("hour")
    known = last.crossJoin(F.broadcast(end)).withColumn("until", F.coalesce(F.lead("hour").over(by_hour), F.col("end")))
    filled = known.where("hour < until").select("pair", F.explode(F.sequence(F.col("hour") + 1, "until")).alias("hour"), "price")
    return filled.withColumn("change", F.col("price") / F.lag("price").over(by_hour) - 1).where("change IS NOT NULL") \
        .select("pair", "hour", "change")


def pair_correlations(trades: DataFrame) -> DataFrame:
    """``pair_a, pair_b, hours, correlation`` for every two pairs: Pearson's coefficient of their hourly changes
    over the hours that both have, null for fewer than two or where one never varies."""
    changes = hourly_changes(trades)
    pairs = trades.select("pair").distinct()
    a, b = changes.select(F.col("pair").alias("pair_a"), "hour", F.col("change").alias("a")), \
        changes.select(F.col("pair").alias("pair_b"), "hour", F.col("change").alias("b"))
    coefficient = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    varies = (F.min("a") != F.max("a")) & (F.min("b") != F.max("b"))
    both = a.join(b, "hour").where("pair_a < pair_b").groupBy("pair_a", "pair_b").agg(
        F.count("*").alias("hours"), F.when(varies, coefficient).alias("correlation"))
    every = pairs.toDF("pair_a").join(pairs.toDF("pair_b"), F.col("pair_a") < F.col("pair_b"))
    return every.join(both, ["pair_a", "pair_b"], "left").select(
        "pair_a", "pair_b", F.coalesce("hours", F.lit(0)).alias("hours"), "correlation")


def with_quotes(trades: DataFrame, live: DataFrame, max_age: int = MAX_QUOTE_AGE) -> DataFrame:
    """``trades`` (venue, pair, date, timestamp, price) with ``quote``, the price of the pair's latest live
    trade (pair, tid, timestamp, price) at or before each and at most ``max_age`` seconds older.

    Time is cut into spans as long as a quote may be old. A live trade is also dealt to the span after its
    own, so each span of a pair is worked on alone, and a busy pair is spread over many tasks."""
    span = F.floor(F.unix_seconds("timestamp") / max_age)
    none = F.lit(None)
    quotes = live.select("pair", F.explode(F.array(span, span + 1)).alias("span"), "timestamp", F.lit(0).alias("kind"), "tid",
                         none.cast("string").alias("venue"), none.cast("date").alias("date"), none.cast("double").alias("price"),
                         F.struct("timestamp", "price").alias("latest"))
    asked = trades.select("pair", span.alias("span"), "timestamp", F.lit(1).alias("kind"), none.cast("bigint").alias("tid"),
                          "venue", "date", "price", none.cast(quotes.schema["latest"].dataType).alias("latest"))
    so_far = Window.partitionBy("pair", "span").orderBy("timestamp", "kind", "tid").rowsBetween(Window.unboundedPreceding, 0)
    found = quotes.union(asked).withColumn("latest", F.last("latest", ignorenulls=True).over(so_far)).where("kind = 1")
    age = F.unix_micros("timestamp") - F.unix_micros("latest.timestamp")
    return found.select("venue", "pair", "date", "timestamp", "price",
                        F.when(age <= max_age * 1_000_000, F.col("latest.price")).alias("quote"))


def venue_premiums(trades: DataFrame, live: DataFrame) -> DataFrame:
    """Per venue, pair and day: trades, those with a quote, and how far their prices lie above or below it."""
    premium = F.col("price") / F.col("quote") - 1
    return with_quotes(trades, live).groupBy("venue", "pair", "date").agg(
        F.count("*").alias("trades"), F.count("quote").alias("matched"), F.avg(premium).alias("mean_premium"),
        F.min(premium).alias("min_premium"), F.max(premium).alias("max_premium"))
