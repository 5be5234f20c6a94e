"""Queries over the live trade feed (``trade_messages``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import market, messages
from tessera.session import use_utc
from tessera.sources.tables import read_table

WINDOW_START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
WINDOW_UNTIL = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)


def _messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "trade_messages")


def unique_live_trades(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalized trades, one per (pair, tid): the copy with the smallest offset."""
    trades = messages.normalize_messages(_messages(spark, base), keep=keep)
    return messages.first_copy_per_trade(trades)


def trade_message_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed body fields of every trade message whose body is a JSON object; a field of the wrong JSON type is null."""
    return messages.parse_messages(_messages(spark, base))


def trade_message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Trade messages that cannot become trades, with the first reason: missing, malformed or bad_field."""
    return messages.reject_messages(_messages(spark, base))


def trade_message_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every valid trade message in the shared trade schema (pair, tid, time, day, price, side, amount); redeliveries kept."""
    return messages.normalize_messages(_messages(spark, base))


def trade_json_serialize(spark: SparkSession, base: str) -> DataFrame:
    """Each normalized trade as compact JSON text, fields in schema order, times in UTC."""
    return messages.serialize_trades(messages.normalize_messages(_messages(spark, base)))


def trade_keyed_records(spark: SparkSession, base: str) -> DataFrame:
    """Topic records: the trade id as a 4-byte big-endian key and the trade JSON as value (ids beyond 32 bits left out)."""
    return messages.keyed_records(messages.normalize_messages(_messages(spark, base)))


def trade_message_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Trades delivered more than once: copies, first and last offsets, arrival spread, identical bodies."""
    trades = messages.normalize_messages(_messages(spark, base), keep=("received_at", "body"))
    return market.redeliveries(trades)


def trade_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Messages received more than a minute after their trade time, with the lag in whole seconds."""
    trades = messages.normalize_messages(_messages(spark, base), keep=("received_at",))
    return market.late_arrivals(trades, limit_seconds=60)


def trades_in_window(spark: SparkSession, base: str) -> DataFrame:
    """Unique trades with a time in the half-open week [2026-03-05, 2026-03-12) UTC."""
    trades = unique_live_trades(spark, base)
    return market.trades_in_window(trades, WINDOW_START, WINDOW_UNTIL).select(
        "pair", "tid", "timestamp", "price", "sell", "amount")


def trade_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Unique trades, volume and sells per pair in epoch-aligned hourly buckets."""
    return market.bucket_counts(unique_live_trades(spark, base), interval_seconds=3600)


def trade_preview_first_n(spark: SparkSession, base: str) -> DataFrame:
    """The first twenty unique trades of each pair by (time, id), ranked from 1."""
    return market.first_n_per_pair(unique_live_trades(spark, base), n=20)


def trade_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """Daily summary per pair: trades, volume, notional, VWAP, sells and price range."""
    return market.daily_summary(unique_live_trades(spark, base))


def trade_price_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate daily median, 95th and 99th percentile price per pair from a mergeable sketch."""
    return market.daily_price_quantiles(unique_live_trades(spark, base))


def trade_order_ids_distinct_approx(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct trades and HyperLogLog estimates of distinct buy and sell orders per pair."""
    trades = messages.normalize_messages(_messages(spark, base),
                                         keep=("buy_order_id", "sell_order_id"))
    return market.distinct_orders(trades)


# The results stated in SQL (DuckDB dialect), for tests. The common part types message bodies the
# way the Spark parser does: a field of the wrong JSON type is null, integers count as numbers.
_TYPED_MESSAGES = """
WITH trade_msgs AS (
  SELECT msg_offset, channel, received_at, body,
         coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_object
  FROM trade_messages WHERE event = 'trade'
), objects AS (
  SELECT msg_offset, channel, received_at, body,
         CAST(CASE WHEN is_object THEN body ELSE '{}' END AS JSON) AS j
  FROM trade_msgs WHERE is_object
), fields AS (
  SELECT msg_offset, channel, received_at, body,
    CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.id' AS BIGINT) END AS id,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j->>'$.timestamp' END AS ts_text,
    CASE WHEN json_type(j, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.amount' AS DOUBLE) END AS amount,
    CASE WHEN json_type(j, '$.amount_str') = 'VARCHAR' THEN j->>'$.amount_str' END AS amount_str,
    CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j->>'$.price' AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.price_str') = 'VARCHAR' THEN j->>'$.price_str' END AS price_str,
    CASE WHEN json_type(j, '$.type') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.type' AS INTEGER) END AS type,
    CASE WHEN json_type(j, '$.buy_order_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.buy_order_id' AS BIGINT) END AS buy_order_id,
    CASE WHEN json_type(j, '$.sell_order_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.sell_order_id' AS BIGINT) END AS sell_order_id
  FROM objects
), checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '-?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts_sec
  FROM fields
), valid AS (
  SELECT * FROM checked
  WHERE id IS NOT NULL AND ts_sec BETWEEN -62135596800 AND 253402300799
    AND price IS NOT NULL AND amount IS NOT NULL AND type IN (0, 1)
), normalized AS (
  SELECT msg_offset, regexp_replace(channel, '^live_trades_', '') AS pair, id AS tid,
         make_timestamp(ts_sec * 1000000) AS "timestamp",
         CAST(make_timestamp(ts_sec * 1000000) AS DATE) AS "date",
         price, type = 1 AS sell, amount, received_at, body, buy_order_id, sell_order_id
  FROM valid
), live AS (
  SELECT * FROM normalized
  QUALIFY row_number() OVER (PARTITION BY pair, tid ORDER BY msg_offset) = 1
)
"""

TRADE_MESSAGE_PARSE_SQL = _TYPED_MESSAGES + """
SELECT msg_offset, id, ts_text AS "timestamp", amount, amount_str, price, price_str, type,
       buy_order_id, sell_order_id
FROM fields
"""

TRADE_MESSAGE_REJECTS_SQL = _TYPED_MESSAGES + """
SELECT msg_offset, channel, CASE WHEN body IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM trade_msgs WHERE NOT is_object
UNION ALL
SELECT msg_offset, channel, 'bad_field' AS reason FROM checked
WHERE msg_offset NOT IN (SELECT msg_offset FROM valid)
"""

TRADE_MESSAGE_NORMALIZE_SQL = _TYPED_MESSAGES + """
SELECT msg_offset, pair, tid, "timestamp", "date", price, sell, amount FROM normalized
"""

TRADE_LATE_ARRIVALS_SQL = _TYPED_MESSAGES + """
SELECT msg_offset, pair, tid, "timestamp", CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at,
       CAST(floor((epoch_us(received_at) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lag_seconds
FROM normalized
WHERE epoch_us(received_at) - epoch_us("timestamp") > 60 * 1000000
"""

TRADE_MESSAGE_REDELIVERIES_SQL = _TYPED_MESSAGES + """
SELECT pair, tid, count(*) AS copies, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       CAST(floor((epoch_us(arg_max(received_at, msg_offset)) - epoch_us(arg_min(received_at, msg_offset))) / 1000000) AS BIGINT) AS spread_seconds,
       count(DISTINCT body) = 1 AS same_body
FROM normalized GROUP BY pair, tid HAVING count(*) > 1
"""

TRADES_IN_WINDOW_SQL = _TYPED_MESSAGES + """
SELECT pair, tid, "timestamp", price, sell, amount FROM live
WHERE "timestamp" >= TIMESTAMP '2026-03-05 00:00:00' AND "timestamp" < TIMESTAMP '2026-03-12 00:00:00'
"""

TRADE_HOURLY_COUNTS_SQL = _TYPED_MESSAGES + """
SELECT pair, make_timestamp(CAST((epoch_us("timestamp") // 1000000 - ((epoch_us("timestamp") // 1000000) % 3600 + 3600) % 3600) AS BIGINT) * 1000000) AS bucket_start,
       count(*) AS trades, sum(amount) AS volume, CAST(count(*) FILTER (WHERE sell) AS BIGINT) AS sells
FROM live GROUP BY ALL
"""

TRADE_PREVIEW_FIRST_N_SQL = _TYPED_MESSAGES + """
SELECT pair, CAST(rnk AS INTEGER) AS rank, tid, "timestamp", price, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY "timestamp", tid) AS rnk FROM live
) WHERE rnk <= 20
"""

TRADE_DAILY_VOLUME_SQL = _TYPED_MESSAGES + """
SELECT pair, "date", count(*) AS trades, sum(amount) AS volume, sum(price * amount) AS notional,
       CASE WHEN sum(amount) <> 0 THEN sum(price * amount) / sum(amount) END AS vwap,
       CAST(count(*) FILTER (WHERE sell) AS BIGINT) AS sells, min(price) AS min_price, max(price) AS max_price
FROM live GROUP BY pair, "date"
"""
