"""Text cleaning expressions for the mail classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by cleaning: ASCII letters, ASCII digits and the six ASCII
# white-space characters (space, tab, line feed, vertical tab, form feed, return).
NOT_KEPT = r"[^A-Za-z0-9 \t\n\x0B\f\r]"
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def clean_text(text: Column, pattern: str = NOT_KEPT) -> Column:
    """Delete every character matching ``pattern``, trim code points <= 32 at both
    ends and lower-case; null stays null."""
    return F.lower(F.regexp_replace(F.regexp_replace(text, pattern, ""), EDGE_CONTROL, ""))
