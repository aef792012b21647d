"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, most: int, *ties: str) -> DataFrame:
    """The ``most`` rows with the smallest hashes of ``key``; equal ones in the order of ``key`` and ``ties``.

    Rows are counted first, and those whose hash lies above the expected share are filtered out where
    they are. The sort then gets little more than ``most`` rows, however many partitions there are. A
    table in which few keys repeat very often may give fewer rows.
    """
    order = F.xxhash64(key)
    count = rows.count()
    wanted = most + 10 * sqrt(most)
    if count > wanted:
        rows = rows.filter(order < F.lit(int(wanted / count * 2**64) - 2**63))
    return rows.orderBy(order, key, *ties).limit(most)
