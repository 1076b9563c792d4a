"""Bounded samples to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The up to ``most`` rows whose keys have the smallest hashes: the same ones on every run."""
    return rows.orderBy(F.xxhash64(F.col(key)), key).limit(most)


def texts_of(documents: DataFrame, sample: DataFrame, key: str) -> DataFrame:
    """``documents`` joined with a sample, which is small enough to send to every task."""
    return documents.join(F.broadcast(sample), key)
