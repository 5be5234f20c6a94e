"""Working tables in the cluster's shared folder, and numbering rows without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_location


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start from the files,
    so neither a lost executor nor a second use computes it again."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_prefix(*tables: DataFrame) -> str:
    """Underscores that no column of the tables begins with, for the names of columns to be dropped again."""
    prefix = "_"
    while any(c.startswith(prefix) for t in tables for c in t.columns):
        prefix += "_"
    return prefix


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_place(df: DataFrame, keys: list[str], order: list[str], name: str,
                  weight: str | None = None) -> DataFrame:
    """Add ``name``: how many rows (or how much ``weight``) of the same ``keys`` come before a row.

    The rows of a key are dealt by a hash of ``order`` into as many buckets as the session has
    shuffle partitions. Only the buckets' totals are summed in sequence, so a key that holds
    most rows is still numbered by many tasks. ``df`` is read twice and should be materialized.
    """
    amount = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    p = free_prefix(df)
    bucket, total, start, inside = f"{p}bucket", f"{p}total", f"{p}start", f"{p}inside"
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(shuffle_width(df))).cast("int"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys, bucket).agg(F.sum(amount).alias(total))
              .select(*[F.col(k).alias(f"{p}k{i}") for i, k in enumerate(keys)], F.col(bucket).alias(f"{p}b"),
                      F.coalesce(F.sum(total).over(before), F.lit(0)).alias(start)))
    same = F.col(bucket) == F.col(f"{p}b")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"{p}k{i}"))
    earlier = (Window.partitionBy(*keys, bucket).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn(inside, F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
            .join(starts, same)
            .withColumn(name, F.col(start) + F.col(inside))
            .drop(bucket, f"{p}b", start, inside, *[f"{p}k{i}" for i in range(len(keys))]))
