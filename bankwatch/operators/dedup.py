"""Keeping one row per key: the first delivery of an operation, the first listing of a passport."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  keep: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key, restricted to ``keys + order + keep``.

    Written as ``min(struct(order..., keep...))`` so that the aggregate combines map-side: each
    task ships at most one row per key it saw, which bounds the shuffle even when one key is
    delivered many times. ``order`` must identify a row within a key for the result to be
    deterministic.
    """
    packed = F.min(F.struct(*[F.col(c) for c in list(order) + list(keep)])).alias("_first")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + list(keep)]))
