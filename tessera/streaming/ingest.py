"""Fetch ingest as an unbounded stream, each trade stored once.

Of the copies of a trade (venue, pair, tid) in a micro-batch the one from the earliest fetch counts. It is
stored unless its key was logged by fetches of the last hours (six by default) before the micro-batch. The
key log lies beside the store in folders by hour of fetch, so the look-up reads the last hours' folders
only, however large the store grows.

Keys are logged before their trades are stored. A micro-batch that is run again finds its own number in the
log; it then leaves its own keys aside and merges its trades into the store by key, so a restart at any
point loses nothing and stores nothing twice. Failed fetches and unusable elements go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.trades import STORE_COLUMNS, STORE_KEY, STORE_SCHEMA
from tessera.operators import fetches as fx
from tessera.session import use_utc
from tessera.sources import store as st
from tessera.sources.streams import stream_table

DEDUP_DELAY = "6 hours"
KEY_LOG_DIR = "_stream_keys"
KEY_LOG_SCHEMA = "venue string, pair string, tid bigint, batch_id bigint, fetch_hour int"


def _hour(time) -> Column:
    """Whole hours since 1970."""
    return F.floor(F.unix_seconds(time) / 3600).cast("int")


def recent_keys(log: DataFrame, trades: DataFrame, delay: str = DEDUP_DELAY) -> DataFrame:
    """The logged keys that ``trades`` may repeat: those of the hours from ``delay`` before their first fetch on."""
    oldest = trades.agg(_hour(F.min("first_fetched_at") - F.expr(f"INTERVAL {delay}"))).first()[0]
    return log.where("false") if oldest is None else log.where(F.col("fetch_hour") >= oldest)


def save_batch(batch: DataFrame, batch_id: int, store: str, quarantine: str, delay: str = DEDUP_DELAY) -> None:
    """Store the new trades of a micro-batch of fetches, and set aside what can't be used."""
    spark, keys = batch.sparkSession, f"{store}/{KEY_LOG_DIR}"
    typed = fx.type_elements(fx.explode_payloads(batch, carry=("venue", "pair", "fetched_at"))).persist()
    trades = fx.first_copy(typed.where(F.col("tid").isNotNull() & F.col("timestamp").isNotNull())).persist()
    new = trades
    try:
        log = st.stored_rows(spark, keys, KEY_LOG_SCHEMA)
        recent = recent_keys(log, trades, delay)
        again = log.isEmpty() or not recent.where(F.col("batch_id") == batch_id).isEmpty()
        new = st.without_stored(trades, recent.where(F.col("batch_id") != batch_id), STORE_KEY).persist()
        st.append_partitioned(new.select(*STORE_KEY, F.lit(batch_id).cast("long").alias("batch_id"),
                                         _hour("first_fetched_at").alias("fetch_hour")), keys, "fetch_hour")
        st.merge_new_rows(new, store, STORE_KEY, all_new=not again)
        unused = fx.failed_fetches(batch).unionByName(fx.unusable_elements(typed))
        st.append_new_keys(unused, quarantine, ["fetch_id", "pos"])
    finally:
        for table in (new, trades, typed):
            table.unpersist()


def start_ingest(spark: SparkSession, stream: DataFrame, store: str, quarantine: str,
                 checkpoint: str, delay: str = DEDUP_DELAY, available_now: bool = False):
    """Start the ingest; returns its streaming query."""
    use_utc(spark)
    w = stream.writeStream.foreachBatch(lambda batch, batch_id: save_batch(batch, batch_id, store, quarantine, delay)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_ingest(spark: SparkSession, base: str, store: str, quarantine: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every fetch available now under ``base``; return the store's rows."""
    stream = stream_table(spark, base, "trade_fetches", max_files_per_trigger)
    start_ingest(spark, stream, store, quarantine, checkpoint, available_now=True).awaitTermination()
    return st.read_store(spark, store, STORE_SCHEMA, STORE_COLUMNS)
