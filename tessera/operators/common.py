"""Small plan-shaping helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` exactly once per row.

    Expressions with lambda functions (``transform``, ``aggregate``, ...) are not
    shared between the places that use them, and the optimizer copies a column's
    expression into later filters and projections that refer to it. Emitting the
    row through a one-element generator makes its columns plain inputs for
    everything above, so a costly array computation runs once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
