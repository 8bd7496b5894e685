"""Strict text-to-number parsing.

Spark's cast trims spaces and accepts a leading '+'; the landed feeds must be
rejected in that case, so a field first has to match an optional '-' followed
by ASCII digits, and then fit the target type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, not $: that also matches before a final line break.
INTEGER_TEXT = r"^-?[0-9]+\z"


def strict_integer(col: Column, type_name: str = "bigint") -> Column:
    """``col`` as an integer of ``type_name``, or null unless it is plain digits in range."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast(type_name))
