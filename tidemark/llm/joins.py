"""Joins with a list of ids whose length is not known beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that are sent to every task (16 MB at most); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def sized(ids: DataFrame) -> DataFrame:
    """``ids``, a stored table of one id column, to be broadcast if it is short."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
