"""Live trade relay: parse, normalize and serialize each message; publish keyed records.

Stateless: every message is handled on its own, redeliveries included. Records
go to a sink whose format is a parameter (``parquet`` or ``json`` files here;
``kafka`` with the usual ``kafka.*`` options where the connector is installed).
Messages that cannot become trades, and trades whose id does not fit the 4-byte
key, are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.trades import fits_int32, int32_key, trade_json
from tessera.operators import messages
from tessera.session import use_utc
from tessera.sources.store import append_new_keys
from tessera.sources.streams import stream_table

RECORD_COLUMNS = ["msg_offset", "topic", "key", "value"]
RECORD, QUARANTINE = "record", "quarantine"


def relay_rows(stream: DataFrame, topic: str = messages.TRANSACTIONS_TOPIC) -> DataFrame:
    """One row per trade message from a single parse: ``outcome`` 'record' with the
    topic, 4-byte key and JSON value, or 'quarantine' with the reason (heartbeats give
    nothing)."""
    parsed = messages.classified(stream)
    t = messages.trade_columns()
    usable = F.col("reason").isNull()
    fits = fits_int32(t["tid"])
    record = usable & fits
    value = trade_json(t["timestamp"], t["date"], t["tid"], t["price"], t["sell"], t["amount"])
    return parsed.select(
        "msg_offset",
        F.when(record, F.lit(topic)).alias("topic"),
        F.when(record, int32_key(t["tid"])).alias("key"),
        F.when(record, value).alias("value"),
        F.when(~usable, F.col("reason")).when(~fits, F.lit("tid_out_of_range")).alias("reason"),
        F.when(record, F.lit(RECORD)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
    )


def start_relay(spark: SparkSession, stream: DataFrame, output: str | None, checkpoint: str,
                sink_format: str = "parquet", sink_options: dict | None = None,
                quarantine: str | None = None, available_now: bool = False,
                topic: str = messages.TRANSACTIONS_TOPIC):
    """Start the relay over a stream of raw messages; returns its streaming query, which parses each
    message once.

    With a file format and no ``quarantine``, records and quarantine rows go to one exactly-once file sink
    at ``output``, partitioned by ``outcome``. With a ``quarantine`` folder, which ``kafka`` needs, each
    micro-batch is parsed, held, and sent to two sinks: records (``key``, ``value``, ``topic``) to the given
    format, and messages set aside to Parquet. A micro-batch repeated after a failure may publish its
    records again, which their keys tell; it sets nothing aside twice.
    """
    use_utc(spark)
    rows, options = relay_rows(stream, topic), dict(sink_options or {})
    if output is not None:
        options["path"] = output
    if sink_format == "kafka" and quarantine is None:
        raise ValueError("a quarantine location is needed when records go to kafka")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records = batch.where(F.col("outcome") == RECORD).select("key", "value", "topic")
            records.write.format(sink_format).mode("append").options(**options).save()
            set_aside = batch.where(F.col("outcome") == QUARANTINE).select("msg_offset", "reason")
            append_new_keys(set_aside, quarantine, ["msg_offset"])
        finally:
            batch.unpersist()

    if quarantine is None:
        writer = rows.writeStream.format(sink_format).options(**options).partitionBy("outcome")
    else:
        writer = rows.writeStream.foreachBatch(publish)
    writer = writer.option("checkpointLocation", f"{checkpoint}/relay")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def relayed_records(spark: SparkSession, output: str, sink_format: str = "parquet") -> DataFrame:
    """Everything the relay has published to a file sink."""
    return (spark.read.format(sink_format).load(output)
            .where(F.col("outcome") == RECORD).select(*RECORD_COLUMNS))


def quarantined(spark: SparkSession, output: str, sink_format: str = "parquet") -> DataFrame:
    """``msg_offset, reason`` of messages the relay set aside."""
    return (spark.read.format(sink_format).load(output)
            .where(F.col("outcome") == QUARANTINE).select("msg_offset", "reason"))


def run_relay(spark: SparkSession, base: str, output: str, checkpoint: str,
              sink_format: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Relay every message available now under ``base`` and return the published records."""
    stream = stream_table(spark, base, "trade_messages", max_files_per_trigger)
    start_relay(spark, stream, output, checkpoint, sink_format, available_now=True).awaitTermination()
    return relayed_records(spark, output, sink_format)
