"""Trade statistics over live trades: windows, buckets, daily summaries, sketches.

All aggregates are keyed by pair (and a time bucket) and rely on Spark's
partial aggregation, so a pair holding a large share of trades is combined
map-side before the shuffle. The top-n preview uses a window limit that Spark
also applies per partition before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timecols import floor_to_second, time_floor, whole_seconds_between


def _instant(value: dt.datetime | str) -> F.Column:
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def trades_in_window(trades: DataFrame, start: dt.datetime | str, until: dt.datetime | str,
                     ts_col: str = "timestamp") -> DataFrame:
    """Trades with ``start <= ts < until``; both bounds are cut to whole seconds."""
    lo = floor_to_second(_instant(start))
    hi = floor_to_second(_instant(until))
    return trades.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def bucket_counts(trades: DataFrame, interval_seconds: int = 3600) -> DataFrame:
    """Trades, volume and sells per pair in epoch-aligned buckets of the interval."""
    return (
        trades.withColumn("bucket_start", time_floor(F.col("timestamp"), interval_seconds))
        .groupBy("pair", "bucket_start")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("amount").alias("volume"),
            F.count(F.when(F.col("sell"), 1)).alias("sells"),
        )
    )


def first_n_per_pair(trades: DataFrame, n: int = 20) -> DataFrame:
    """The first n trades of each pair by (timestamp, tid), ranked from 1."""
    if n <= 0:
        return trades.where(F.lit(False)).select(
            "pair", F.lit(0).alias("rank"), "tid", "timestamp", "price", "amount")
    w = Window.partitionBy("pair").orderBy("timestamp", "tid")
    return (
        trades.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("pair", "rank", "tid", "timestamp", "price", "amount")
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Count, volume, notional, VWAP, sells and price range per (pair, UTC day)."""
    agg = trades.groupBy("pair", "date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("amount").alias("volume"),
        F.sum(F.col("price") * F.col("amount")).alias("notional"),
        F.count(F.when(F.col("sell"), 1)).alias("sells"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    vwap = F.when(F.col("volume") != 0, F.col("notional") / F.col("volume"))
    return agg.select("pair", "date", "trades", "volume", "notional", vwap.alias("vwap"),
                      "sells", "min_price", "max_price")


def daily_price_quantiles(trades: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50, p95 and p99 of price per (pair, day) from a mergeable sketch.

    The rank error is at most n / accuracy: 0.1% of a day's trades by default, a
    tenth of a 1% allowance, while each group's sketch stays small (its size grows
    with the accuracy, and there is one sketch per pair and day).
    """
    q = F.percentile_approx("price", [0.5, 0.95, 0.99], accuracy)
    return (
        trades.groupBy("pair", "date")
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
        .select("pair", "date", "trades",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def distinct_orders(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct trades and HyperLogLog estimates of distinct buy and sell orders.

    Each trade is first folded to its distinct order ids; the sketches, of many kilobytes
    each, are then kept per pair only. A plain distinct count beside them would keep two
    for every trade.
    """
    orders = F.collect_set(F.struct("buy_order_id", "sell_order_id"))
    return (
        trades.groupBy("pair", "tid").agg(orders.alias("orders"))
        .select("pair", "tid", F.posexplode("orders").alias("place", "order"))
        .groupBy("pair")
        .agg(
            F.count(F.when(F.col("place") == 0, F.col("tid"))).alias("trades"),
            F.approx_count_distinct("order.buy_order_id", rsd).alias("buy_orders"),
            F.approx_count_distinct("order.sell_order_id", rsd).alias("sell_orders"),
        )
    )


def redeliveries(trades: DataFrame) -> DataFrame:
    """Trades delivered more than once: copies, offsets, time spread, identical bodies.

    Needs ``msg_offset``, ``received_at`` and ``body`` on each message row.
    """
    agg = trades.groupBy("pair", "tid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min_by("received_at", "msg_offset").alias("first_received"),
        F.max_by("received_at", "msg_offset").alias("last_received"),
        (F.min("body") == F.max("body")).alias("same_body"),
    )
    return agg.where(F.col("copies") > 1).select(
        "pair", "tid", "copies", "first_offset", "last_offset",
        whole_seconds_between(F.col("last_received"), F.col("first_received")).alias("spread_seconds"),
        F.coalesce(F.col("same_body"), F.lit(False)).alias("same_body"),
    )


def late_arrivals(trades: DataFrame, limit_seconds: int = 60) -> DataFrame:
    """Messages received more than ``limit_seconds`` after their trade time."""
    lag_micros = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return trades.where(lag_micros > F.lit(limit_seconds * 1_000_000)).select(
        "msg_offset", "pair", "tid", "timestamp", "received_at",
        whole_seconds_between(F.col("received_at"), F.col("timestamp")).alias("lag_seconds"),
    )
