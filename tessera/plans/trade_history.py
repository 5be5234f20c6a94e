"""Trade history up to the present, from the batch store (``trade_fetches``) and the live feed (``trade_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import join_small
from tessera.plans import fetch_trades, live_trades
from tessera.session import fresh_location
from tessera.sources import store

COLUMNS = ["feed", "pair", "tid", "timestamp", "date", "price", "sell", "amount"]
LIVE = "live"


def store_reach(spark: SparkSession, store_path: str) -> DataFrame:
    """``pair, cut``: the end of the last window that the store has saved for a pair, over all venues.
    It comes from the store's progress log; the cut of a pair that was never fetched successfully is null."""
    log = store.stored_rows(spark, f"{store_path}/{fetch_trades.PROGRESS_DIR}", fetch_trades.PROGRESS_SCHEMA)
    return log.groupBy("pair").agg(F.max("window_end").alias("cut"))


def continued(stored: DataFrame, reach: DataFrame, live: DataFrame) -> DataFrame:
    """All stored trades, and the live trades of each pair from its cut on; all of them without a cut."""
    later = join_small(live, reach, "pair", "left").where(F.col("cut").isNull() | (F.col("timestamp") >= F.col("cut")))
    return stored.withColumn("feed", F.col("venue")).select(*COLUMNS).unionByName(
        later.withColumn("feed", F.lit(LIVE)).select(*COLUMNS))


def trade_current_history(spark: SparkSession, base: str) -> DataFrame:
    """Each pair's trades up to the present: the batch store as far as it reaches, then the live feed."""
    path = fresh_location(spark, "trade-store")
    stored = fetch_trades.ingest_fetches(spark, fetch_trades.landed_fetches(spark, base), path)
    return continued(stored, store_reach(spark, path), live_trades.unique_live_trades(spark, base))


# The result stated in SQL (DuckDB dialect), for tests.
TRADE_CURRENT_HISTORY_SQL = f"""
WITH stored AS ({fetch_trades.TRADE_BATCH_INGEST_SQL}),
reach AS (SELECT pair, max(window_end) AS cut FROM ({fetch_trades.TRADE_FETCH_WINDOWS_SQL}) GROUP BY pair),
live AS (
  SELECT * FROM ({live_trades.TRADE_MESSAGE_NORMALIZE_SQL})
  QUALIFY row_number() OVER (PARTITION BY pair, tid ORDER BY msg_offset) = 1
)
SELECT venue AS feed, pair, tid, "timestamp", "date", price, sell, amount FROM stored
UNION ALL
SELECT 'live', l.pair, tid, "timestamp", "date", price, sell, amount
FROM live l LEFT JOIN reach r ON l.pair = r.pair WHERE cut IS NULL OR "timestamp" >= cut
"""
