"""Live trade messages: parse, reject, normalize, serialize and key.

Every function here is stateless and row-wise, so the same code runs on a
batch DataFrame and on a streaming one (the relay job reuses it unchanged).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.json_text import STRICT, is_json_object, only_text
from tessera.functions.timecols import epoch_seconds_in_range, integer_epoch_string, utc_date
from tessera.functions.trades import fits_int32, int32_key, trade_json

# Declared body schema of a live trade message; unknown fields are ignored. Text fields are
# read with their JSON type, since a number is not taken for a text.
TRADE_BODY_SCHEMA = (
    "id bigint, timestamp variant, amount double, amount_str variant, price double, "
    "price_str variant, type int, buy_order_id bigint, sell_order_id bigint"
)
CHANNEL_PREFIX = "live_trades_"
TRANSACTIONS_TOPIC = "transactions"


def _with_parsed(messages: DataFrame) -> DataFrame:
    """Trade-event messages with the parsed body ``j`` and the JSON-object test ``is_object``.

    The parsed struct is produced by a one-element generator: filters on its
    fields then stay above the parse instead of being pushed below it with a
    fresh ``from_json`` per referenced field, so each body is parsed once.
    """
    return (
        messages.where(F.col("event") == "trade")
        .withColumn("is_object", is_json_object(F.col("body")))
        .withColumn("j", F.explode(F.array(F.from_json("body", TRADE_BODY_SCHEMA, STRICT))))
    )


def classified(messages: DataFrame) -> DataFrame:
    """Trade messages with the parsed body ``j``, the epoch seconds ``ts_sec`` and
    ``reason`` (null for usable trades). Parse once, then derive trades and rejects."""
    parsed = _with_parsed(messages)
    ts_sec = integer_epoch_string(only_text(F.col("j.timestamp")))
    good_fields = (
        F.col("j.id").isNotNull()
        & ts_sec.isNotNull() & epoch_seconds_in_range(ts_sec)
        & F.col("j.price").isNotNull()
        & F.col("j.amount").isNotNull()
        & F.col("j.type").isin(0, 1)
    )
    reason = (
        F.when(F.col("body").isNull(), F.lit("missing"))
        .when(~F.col("is_object"), F.lit("malformed"))
        .when(~F.coalesce(good_fields, F.lit(False)), F.lit("bad_field"))
    )
    return parsed.withColumn("ts_sec", ts_sec).withColumn("reason", reason)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed body fields of every trade message whose body is a JSON object."""
    return _with_parsed(messages).where(F.col("is_object")).select(
        "msg_offset",
        F.col("j.id").alias("id"),
        only_text(F.col("j.timestamp")).alias("timestamp"),
        F.col("j.amount").alias("amount"),
        only_text(F.col("j.amount_str")).alias("amount_str"),
        F.col("j.price").alias("price"),
        only_text(F.col("j.price_str")).alias("price_str"),
        F.col("j.type").alias("type"),
        F.col("j.buy_order_id").alias("buy_order_id"),
        F.col("j.sell_order_id").alias("sell_order_id"),
    )


def reject_messages(messages: DataFrame, parsed: bool = False) -> DataFrame:
    """Trade messages that cannot become trades, with the first matching reason.

    With ``parsed=True`` the input is already the output of ``classified``.
    """
    source = messages if parsed else classified(messages)
    return source.where(F.col("reason").isNotNull()).select(
        "msg_offset", "channel", "reason"
    )


def normalize_messages(messages: DataFrame, keep: tuple[str, ...] = (),
                       parsed: bool = False) -> DataFrame:
    """Valid trade messages in the shared trade schema; one row per message.

    ``keep`` names extra columns to carry along (for example ``received_at``,
    ``body`` or the order ids) for operators that need them. With ``parsed=True``
    the input is already the output of ``classified``.
    """
    extra = {
        "received_at": F.col("received_at"),
        "body": F.col("body"),
        "channel": F.col("channel"),
        "buy_order_id": F.col("j.buy_order_id"),
        "sell_order_id": F.col("j.sell_order_id"),
    }
    source = messages if parsed else classified(messages)
    return source.where(F.col("reason").isNull()).select(
        "msg_offset",
        *[col.alias(name) for name, col in trade_columns().items()],
        *[extra[name].alias(name) for name in keep],
    )


def trade_columns() -> dict[str, Column]:
    """The trade schema's columns computed from a row of ``classified`` output."""
    ts = F.timestamp_seconds(F.col("ts_sec"))
    return {
        "pair": F.regexp_replace("channel", f"^{CHANNEL_PREFIX}", ""),
        "tid": F.col("j.id"),
        "timestamp": ts,
        "date": utc_date(ts),
        "price": F.col("j.price"),
        "sell": F.col("j.type") == 1,
        "amount": F.col("j.amount"),
    }


def serialize_trades(trades: DataFrame) -> DataFrame:
    """``msg_offset, json``: each trade as compact JSON in schema field order."""
    return trades.select(
        "msg_offset",
        trade_json(F.col("timestamp"), F.col("date"), F.col("tid"), F.col("price"),
                   F.col("sell"), F.col("amount")).alias("json"),
    )


def keyed_records(trades: DataFrame, topic: str = TRANSACTIONS_TOPIC) -> DataFrame:
    """Message-topic records: 4-byte big-endian trade id key and JSON value.

    Trade ids outside the signed 32-bit range are left out; the relay job sends
    them to its quarantine instead.
    """
    return trades.where(fits_int32(F.col("tid"))).select(
        "msg_offset",
        F.lit(topic).alias("topic"),
        int32_key(F.col("tid")).alias("key"),
        trade_json(F.col("timestamp"), F.col("date"), F.col("tid"), F.col("price"),
                   F.col("sell"), F.col("amount")).alias("value"),
    )


def first_copy_per_trade(trades: DataFrame, keys: tuple[str, ...] = ("pair", "tid"),
                         order: str = "msg_offset") -> DataFrame:
    """One row per trade key: the copy with the smallest ``order`` value.

    An aggregate of ``min(struct(order, ...))`` shuffles once on the key with a
    map-side partial step, so redeliveries are folded before the exchange.
    """
    others = [c for c in trades.columns if c not in keys and c != order]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("first")
    return trades.groupBy(*keys).agg(packed).select(
        *keys, F.col(f"first.{order}").alias(order), *[F.col(f"first.{c}").alias(c) for c in others]
    )
