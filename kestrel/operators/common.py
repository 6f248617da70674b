"""Small plan-building helpers used across the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Sides at most this many rows may be broadcast; larger ones are left to a
# shuffle join chosen by the planner.
BROADCAST_MAX_ROWS = 2_000_000

T = TypeVar("T")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       rows: int | None = None) -> DataFrame:
    """Hint a broadcast only after checking the row count.

    ``rows`` may pass a count that is already known, so that no extra job
    runs.  Beyond the limit the DataFrame is returned as is and the planner
    falls back to a sort-merge or shuffled hash join.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank",
              partition_by: Sequence[str | Column] = ()) -> DataFrame:
    """Add a 1-based ``row_number`` column in the given order.

    Without ``partition_by`` this moves all rows into one task, so it is
    only applied to results of bounded size (after a top-k or over a small
    grouped result).
    """
    w = Window.orderBy(*order)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as a distributed per-partition top-k
    (``TakeOrderedAndProject``); only k rows per partition move.
    """
    return rank_rows(df.orderBy(*order).limit(k), order, name)


def rounded(c: str | Column, digits: int = 9) -> Column:
    """A rounded copy of a score used only for ordering, so that summation
    order cannot reorder near-equal values."""
    return F.round(F.col(c) if isinstance(c, str) else c, digits)


def run_parallel(tasks: Sequence[Callable[[], T]], parallelism: int = 4) -> list[T]:
    """Run independent Spark actions (such as fits of different candidate
    models) from a few driver threads, results in task order.

    Each task submits its own jobs, so small fits share the executors
    instead of leaving most of them idle; this is what ``parallelism`` does
    in Spark ML's tuning classes.  Threads inherit the caller's local
    properties (job group, scheduler pool) and the active session's job tags.
    """
    tasks = list(tasks)
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    session = SparkSession.getActiveSession()
    inherit = (inheritable_thread_target(session) if session is not None
               else inheritable_thread_target)
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(inherit(t)) for t in tasks]
        return [f.result() for f in futures]
