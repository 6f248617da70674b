"""Repeatable sampling, splits and folds.

Membership is a function of a seed and the row's own key, hashed on the
JVM with xxhash64, so it does not depend on partitioning, row order or a
random generator's state, and a recomputed partition after an executor
loss gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def unit_hash(keys: Sequence[str | Column], seed: int = 42, salt: str = "") -> Column:
    """A uniform value in [0, 1) from the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def bernoulli_sample(df: DataFrame, keys: Sequence[str], fraction: float,
                     seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.filter(unit_hash(keys, seed, "sample") < F.lit(float(fraction)))


def split_column(keys: Sequence[str], weights: Sequence[float], names: Sequence[str],
                 seed: int = 42) -> Column:
    """The split name of each row, by cumulative weight ranges of its hash."""
    total = float(sum(weights))
    u = unit_hash(keys, seed, "split")
    expr, acc = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(name)))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def fold_column(keys: Sequence[str], k: int, seed: int = 42) -> Column:
    """Fold 0 .. k-1 of each row."""
    return F.floor(unit_hash(keys, seed, "fold") * F.lit(k)).cast("int")
