"""Order statistics without moving a whole table into one task.

Running totals over a global order (ROC curves, exact quantiles, positions)
are usually written as a window with no ``partitionBy``, which sends every
row to a single task.  Here the ordered key is first cut into ranges at
approximate quantiles (a small list of cut points brought to the driver),
each range is summed on its own, the per-range totals (ranges x groups
rows) become broadcast offsets, and the running total inside a range is an
ordinary partitioned window.  The answer is exact; only the range
boundaries are approximate, which affects balance, not results.

One planning job per call gathers the row count, the number of groups and
the cut points together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.common import broadcast_if_small
from kestrel.session import cut_lineage

DEFAULT_RANGES = 64

@dataclass(frozen=True)
class RangePlan:
    rows: int
    groups: int
    cuts: tuple[float, ...]


def _join_groups(df: DataFrame, side: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on group keys, where a NULL key is a group like any other."""
    side = side.withColumnsRenamed({k: f"_side_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_side_{k}")) for k in keys]
    return df.join(side, same).drop(*[f"_side_{k}" for k in keys])


def _range_column(key: Column, cuts: Sequence[float]) -> Column:
    expr = None
    for i, c in enumerate(cuts):
        cond = key < F.lit(c)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    if expr is None:
        return F.lit(0)
    return expr.otherwise(F.lit(len(cuts)))


def plan_ranges(df: DataFrame, key: str, groups: Sequence[str] = (),
                ranges: int = DEFAULT_RANGES) -> RangePlan:
    """Row count, group count and range cut points in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if groups:
        aggs.append(F.count_distinct(F.struct(*groups)).alias("g"))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        aggs.append(F.percentile_approx(F.col(key), probs, 4 * ranges * 10).alias("q"))
    row = df.agg(*aggs).first()
    rows = int(row["n"])
    n_groups = int(row["g"]) if groups else 1
    cuts: tuple[float, ...] = ()
    if ranges > 1 and row["q"]:
        cuts = tuple(sorted(set(float(q) for q in row["q"] if q is not None)))
    return RangePlan(rows, max(n_groups, 1), cuts)


def running_totals(df: DataFrame, key: str, sums: Sequence[str],
                   groups: Sequence[str] = (), descending: bool = False,
                   ranges: int = DEFAULT_RANGES, plan: RangePlan | None = None) -> DataFrame:
    """Add ``<c>_before`` for each column in ``sums``: the total of ``c`` over
    all rows of the same group that come strictly before in key order.

    ``df`` should hold one row per (groups, key), e.g. counts per distinct
    score; ``key`` must be numeric and non-NULL.  Descending order is
    handled by ranging on the negated key; a given ``plan`` must have been
    made on that same ordering key.
    """
    groups = list(groups)
    order_key = F.col(key).cast("double")
    if descending:
        order_key = -order_key
    keyed = df.withColumn("_ok", order_key)
    plan = plan or plan_ranges(keyed, "_ok", groups, ranges)
    ranged = keyed.withColumn("_range", _range_column(F.col("_ok"), plan.cuts))
    totals = ranged.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    w_off = (Window.partitionBy(*groups).orderBy("_range") if groups
             else Window.orderBy("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_range", *[
        F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in sums])
    offsets = broadcast_if_small(offsets, rows=(len(plan.cuts) + 1) * plan.groups)
    w_in = (Window.partitionBy(*groups, "_range").orderBy("_ok")
            .rowsBetween(Window.unboundedPreceding, -1))
    out = _join_groups(ranged, offsets, [*groups, "_range"])
    for c in sums:
        out = out.withColumn(f"{c}_before",
                             F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0)))
    return out.drop("_ok", "_range", *[f"_o_{c}" for c in sums])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    groups: Sequence[str] = (), names: Sequence[str] | None = None,
                    ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Exact quantiles with linear interpolation at position p*(n - 1).

    NULL and NaN values are skipped.  Values are first counted per distinct
    value, so repeated values (and a group holding a large share of rows)
    shrink before any ordering; positions come from ``running_totals``.
    Returns one row per group with one column per probability (``names``
    or ``q<i>``).

    The positions come from ranged running totals at every size, so no task
    ever holds an unbounded set of values.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    keyed = list(groups) or ["_all"]
    src = df if groups else df.withColumn("_all", F.lit(0))
    v = F.col(value).cast("double")
    counts = (src.filter(v.isNotNull() & ~F.isnan(v))
              .groupBy(*keyed, v.alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    plan = plan_ranges(counts.withColumn("_ok", F.col("_v")), "_ok", keyed, ranges)
    placed = running_totals(counts, "_v", ["_c"], keyed, plan=plan)
    sizes = counts.groupBy(*keyed).agg(F.sum("_c").alias("_n"))
    placed = _join_groups(placed, broadcast_if_small(sizes, rows=plan.groups), keyed)
    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when(_holds(lo), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(_holds(hi), F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.max(pos - lo).alias(f"_fr{i}"))
    picked = placed.groupBy(*keyed).agg(*aggs)
    cols = [F.col(g) for g in groups]
    for i, name in enumerate(names):
        lo_v, hi_v, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        cols.append(F.when(hi_v == lo_v, lo_v).otherwise(lo_v + (hi_v - lo_v) * fr).alias(name))
    return picked.select(*cols)


def _holds(idx: Column) -> Column:
    """The counted value whose 0-based positions include ``idx``."""
    return (F.col("_c_before") <= idx) & (idx < F.col("_c_before") + F.col("_c"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """1-based consecutive positions in ``order`` over the whole table.

    The rows are range-partitioned on the full sort key (so one hot leading key is split by the tie-breaking
    columns), checkpointed so that the partition each row landed in is
    fixed, counted per partition, and numbered inside each partition plus
    the broadcast offset of the partitions before it.
    """
    spark = df.sparkSession
    parts = partitions or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = cut_lineage(df.repartitionByRange(parts, *order)
                         .withColumn("_part", F.spark_partition_id()))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    w_off = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(sizes.select("_part", F.coalesce(F.sum("_size").over(w_off),
                                                           F.lit(0)).alias("_off")))
    inner = Window.partitionBy("_part").orderBy(*order)
    return (placed.join(offsets, "_part")
            .withColumn(name, (F.col("_off") + F.row_number().over(inner)).cast("long"))
            .drop("_part", "_off"))
