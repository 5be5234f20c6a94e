"""Streaming readers over the input tables.

A table ``<base>/<name>.parquet`` is one file or a folder of part files; new files that
land in the folder are picked up by later micro-batches. By default a micro-batch takes
every file that has arrived: the files of a table written at once have no order among
them. ``max_files_per_trigger`` bounds a micro-batch where files land in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A pattern matches a single file as well as a folder; a plain path must be a folder.
    return reader.parquet(f"{base.rstrip('/')}/{name}[.]parquet")
