"""Join helpers that broadcast a side only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType

# Largest size that a side may have to be broadcast by these helpers.
MAX_BROADCAST_BYTES = 64 << 20


def _bytes(column: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 8
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, (StringType, BinaryType)):
            return F.coalesce(F.octet_length(F.array_join(column.cast("array<string>"), "--------")), F.lit(0)) + 8
        return F.greatest(F.size(column), F.lit(0)) * 8 + 8
    return F.lit(8)


def side_bytes(df: DataFrame) -> int:
    """Size of all rows of ``df`` in bytes: texts and arrays by their lengths, other values as 8."""
    row = sum((_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(8)).cast("long")
    return df.agg(F.sum(row)).collect()[0][0] or 0


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join, broadcasting ``small`` only when it is proven to be small.

    Otherwise Spark plans a shuffle join, and adaptive execution may still pick
    a broadcast from measured sizes or split skewed partitions.
    """
    if side_bytes(small) <= max_bytes:
        small = F.broadcast(small)
    return big.join(small, on, how)
