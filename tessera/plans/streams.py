"""Streaming queries run to completion over the tables available now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.mail import train_spam_classifier
from tessera.session import fresh_location, use_utc
from tessera.sources.tables import read_table
from tessera.streaming import bars, ingest, relay, spam_filter


def trade_live_relay(spark: SparkSession, base: str) -> DataFrame:
    """The live relay run over all available messages into fresh sinks; the published records."""
    root = fresh_location(spark, "live-relay")
    return relay.run_relay(spark, base, f"{root}/relay", f"{root}/checkpoint")


def trade_stream_ingest_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Fetch ingest run as a stream over all available fetches; the stored trades."""
    root = fresh_location(spark, "stream-ingest")
    return ingest.run_ingest(spark, base, f"{root}/store", f"{root}/quarantine", f"{root}/checkpoint")


def trade_minute_bars_stream(spark: SparkSession, base: str) -> DataFrame:
    """One-minute bars computed as a stream over all available messages; the current bars."""
    root = fresh_location(spark, "minute-bars")
    return bars.run_bars(spark, base, f"{root}/bars", f"{root}/checkpoint")


def mail_spam_filter_stream(spark: SparkSession, base: str) -> DataFrame:
    """The spam classifier's saved model applied to all available mail lines as a stream; the predictions."""
    use_utc(spark)
    root = fresh_location(spark, "spam-filter")
    train_spam_classifier(read_table(spark, base, "mail_lines"), f"{root}/model")
    return spam_filter.run_filter(spark, base, f"{root}/model", f"{root}/lines", f"{root}/checkpoint")
