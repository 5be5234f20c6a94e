"""One-minute price bars per pair from the live trade stream.

Each (pair, tid) counts once: repeats are dropped with state bounded by a watermark on the time of
arrival, so a trade dated wrongly can't make others late. Trades count however late they come.
Each micro-batch appends the part of every bar that its own trades make to its own ``batch_id``
folder; the current bars are these parts put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import messages
from tessera.session import use_utc
from tessera.sources.store import stored_rows
from tessera.sources.streams import stream_table

#: How long after the first copy of a trade a repeat is recognized.
REPEAT_LIMIT = "1 day"
BAR = ["pair", "minute_start"]
PART_SCHEMA = ("pair string, minute_start timestamp, "
               "first struct<timestamp:timestamp,tid:bigint,price:double>, high double, low double, "
               "last struct<timestamp:timestamp,tid:bigint,price:double>, volume double, trades bigint, "
               "sells bigint, batch_id bigint")


def bar_parts(trades: DataFrame) -> DataFrame:
    """What some unique trades add to their bars."""
    deal = F.struct("timestamp", "tid", "price")
    return (trades.groupBy("pair", F.date_trunc("minute", "timestamp").alias("minute_start"))
            .agg(F.min(deal).alias("first"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max(deal).alias("last"), F.sum("amount").alias("volume"),
                 F.count(F.lit(1)).alias("trades"), F.count(F.when(F.col("sell"), 1)).alias("sells")))


def joined_bars(parts: DataFrame) -> DataFrame:
    """Bars from their parts."""
    return parts.groupBy(*BAR).agg(
        F.min("first")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last")["price"].alias("close"), F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"), F.sum("sells").alias("sells"))


def minute_bars(trades: DataFrame) -> DataFrame:
    """Bars over unique trades."""
    return joined_bars(bar_parts(trades))


def start_bars(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str,
               repeats: str = REPEAT_LIMIT, available_now: bool = False):
    use_utc(spark)
    trades = messages.normalize_messages(stream, keep=("received_at",))
    unique = trades.withWatermark("received_at", repeats).dropDuplicatesWithinWatermark(["pair", "tid"])

    def write(batch: DataFrame, batch_id: int) -> None:
        bar_parts(batch).write.mode("append").parquet(f"{output}/batch_id={batch_id}")

    w = (unique.writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_bars(spark: SparkSession, output: str) -> DataFrame:
    """All bars as they stand now. A micro-batch that was replayed has written its parts twice;
    one of each counts."""
    return joined_bars(stored_rows(spark, output, PART_SCHEMA).dropDuplicates([*BAR, "batch_id"]))


def run_bars(spark: SparkSession, base: str, output: str, checkpoint: str,
             max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, base, "trade_messages", max_files_per_trigger)
    start_bars(spark, stream, output, checkpoint, available_now=True).awaitTermination()
    return current_bars(spark, output)
