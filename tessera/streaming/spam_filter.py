"""Spam filter: mail lines sorted into good and spam as they arrive, by a model fitted and saved earlier.

Each line is judged by its text alone. Lines without text are quarantined. Both outcomes leave through
one exactly-once file sink partitioned by ``outcome``, so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import use_utc
from tessera.sources.store import stored_rows
from tessera.sources.streams import stream_table

SORTED, QUARANTINE = "sorted", "quarantine"
SORTED_SCHEMA = "line_id bigint, prediction double, outcome string"


def sorted_lines(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """``line_id, prediction, outcome`` of each line: 0.0 good or 1.0 spam; null and quarantined without text."""
    held = lines.select("line_id", F.coalesce("text", F.lit("")).alias("text"), F.col("text").isNotNull().alias("has_text"))
    return model.transform(held).select(
        "line_id", F.when(F.col("has_text"), F.col("prediction")).alias("prediction"),
        F.when(F.col("has_text"), SORTED).otherwise(QUARANTINE).alias("outcome"))


def start_filter(spark: SparkSession, stream: DataFrame, model_path: str, output: str, checkpoint: str,
                 available_now: bool = False):
    """Start the filter over a stream of mail lines with the model saved at ``model_path``."""
    use_utc(spark)
    w = (sorted_lines(stream, PipelineModel.load(model_path)).writeStream.format("parquet")
         .option("path", output).option("checkpointLocation", checkpoint).partitionBy("outcome"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def predictions(spark: SparkSession, output: str) -> DataFrame:
    """``line_id, prediction`` of every line sorted so far."""
    return stored_rows(spark, output, SORTED_SCHEMA).where(F.col("outcome") == SORTED).select("line_id", "prediction")


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    """``line_id`` of every line without text."""
    return stored_rows(spark, output, SORTED_SCHEMA).where(F.col("outcome") == QUARANTINE).select("line_id")


def run_filter(spark: SparkSession, base: str, model_path: str, output: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Sort every line available now under ``base`` and return the predictions."""
    stream = stream_table(spark, base, "mail_lines", max_files_per_trigger)
    start_filter(spark, stream, model_path, output, checkpoint, available_now=True).awaitTermination()
    return predictions(spark, output)
