"""Table profiling: counts, gaps, distributions and grouped summaries.

Wide statistics are computed in one aggregate over the table and then
unpivoted, so each table is scanned once per statistic family; order
statistics go through ``ordered.exact_quantiles``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.common import broadcast_if_small
from kestrel.operators.ordered import exact_quantiles

_TYPE_NAMES = {T.LongType: "long", T.IntegerType: "int", T.DoubleType: "double",
               T.StringType: "string", T.FloatType: "float", T.ShortType: "short",
               T.BooleanType: "boolean", T.TimestampType: "timestamp"}


def type_name(dt: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dt), dt.simpleString())


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def missing_as_null(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes NULL, so both count as missing."""
    return df.select(*[F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
                       if _is_floating(f.dataType) else F.col(f.name) for f in df.schema.fields])


def _unpivot_one_row(row_df: DataFrame, columns: Sequence[str],
                     stats: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn a one-row wide aggregate with ``<stat>__<column>`` fields into
    one row per column; ``stats`` lists (name, spark type)."""
    structs = []
    for i, c in enumerate(columns):
        fields = [F.lit(c).alias("column"), F.lit(i).alias("_pos")]
        for name, typ in stats:
            fields.append(F.col(f"{name}__{i}").cast(typ).alias(name))
        structs.append(F.struct(*fields))
    return row_df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def table_counts(df: DataFrame) -> DataFrame:
    """Rows, non-NULL and exact distinct non-NULL values of every column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"non_null__{i}"),
                 F.count_distinct(F.col(c)).alias(f"distinct__{i}")]
    wide = df.agg(*aggs)
    wide = wide.select("*", *[F.col("rows").alias(f"rows__{i}") for i in range(len(cols))])
    long = _unpivot_one_row(wide, cols, [("rows", "long"), ("non_null", "long"),
                                         ("distinct", "long")])
    return long.select("column", "rows", "non_null", "distinct",
                       F.lit(len(cols)).cast("int").alias("columns"))


def text_and_number_stats(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, empty texts, distinct values, characters and total.

    Characters are NULL for number columns, and totals for text columns.  Each
    value is counted first, so a frequent one costs a row per task, and all
    figures follow from the counts.  They are summed where the counts lie, so
    no task holds all values of a column.
    """
    fields = df.schema.fields
    numbers = [i for i, f in enumerate(fields) if _is_numeric(f.dataType)]
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.col(f"`{f.name}`").cast("string").alias("value"))
                                 for i, f in enumerate(fields)])).alias("v")
    counted = df.select(values).groupBy("v.at", "v.value").agg(F.count(F.lit(1)).alias("n"))
    is_number = F.col("at").isin(numbers)
    number = F.when(is_number, F.expr("try_cast(value AS double)"))
    sums = counted.groupBy("at").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(~is_number & (F.col("value") == ""), F.col("n"))).alias("empty"), F.count("value").alias("distinct_values"),
        F.sum(F.when(~is_number, F.char_length("value") * F.col("n"))).alias("characters"),
        F.sum(number * F.col("n")).alias("total"))
    columns = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "at int, column_name string")
    found = lambda c: F.coalesce(c, F.lit(0))
    return columns.join(sums, "at", "left").select(
        "column_name", *[found(c).alias(c) for c in ("rows", "nulls", "empty", "distinct_values")],
        F.when(~is_number, found("characters")).alias("characters"), F.when(is_number, found("total")).alias("total"))


def null_counts(df: DataFrame) -> DataFrame:
    """NULL (and, in floating columns, NaN) values per column with their share."""
    clean = missing_as_null(df)
    cols = clean.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls__{i}") for i, c in enumerate(cols)]
    wide = clean.agg(*aggs)
    wide = wide.select("*", *[F.try_divide(f"nulls__{i}", "_rows").alias(f"share__{i}")
                              for i in range(len(cols))])
    return _unpivot_one_row(wide, cols, [("nulls", "long"), ("share", "double")]) \
        .select("column", "nulls", "share")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per value of each listed column, NULL being a value of its own.

    Values are written as strings (integers without decimals).  The long
    form aggregates partially on the map side, so a hot value costs one
    row per task before the shuffle.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                         F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return (df.select(pairs.alias("p")).select("p.*")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type, gaps, distinct values, zeros, moments,
    quartiles, top value (strings) and the table's duplicate-row count."""
    clean = missing_as_null(df)
    fields = clean.schema.fields
    cols = [f.name for f in fields]
    numeric = [f.name for f in fields if _is_numeric(f.dataType)]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]

    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"missing__{i}"),
                 F.count_distinct(c).alias(f"distinct__{i}")]
        if _is_numeric(f.dataType):
            d = c.cast("double")
            aggs += [F.count_if(d == 0).alias(f"zeros__{i}"), F.avg(d).alias(f"mean__{i}"),
                     F.stddev_samp(d).alias(f"std__{i}"), F.min(d).alias(f"min__{i}"),
                     F.max(d).alias(f"max__{i}")]
        else:
            for name in ("zeros", "mean", "std", "min", "max"):
                aggs.append(F.lit(None).alias(f"{name}__{i}"))
    wide = clean.agg(*aggs)
    stats = _unpivot_one_row(wide, cols, [("missing", "long"), ("distinct", "long"),
                                          ("zeros", "long"), ("mean", "double"),
                                          ("std", "double"), ("min", "double"),
                                          ("max", "double")])

    long_num = clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
        for c in numeric])).alias("p")).select("p.*")
    quarts = exact_quantiles(long_num, "v", [0.25, 0.5, 0.75], ["column"],
                             ["q25", "median", "q75"])

    if strings:
        long_str = clean.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in strings]))
            .alias("p")).select("p.*").filter(F.col("v").isNotNull())
        per_value = long_str.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
        # highest count first, ties by the smaller string: min over (-count, value)
        tops = (per_value.groupBy("column")
                .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("t"))
                .select("column", F.col("t.v").alias("top"), (-F.col("t.neg")).alias("top_rows")))
    else:
        tops = stats.select("column", F.lit(None).cast("string").alias("top"),
                            F.lit(None).cast("long").alias("top_rows")).limit(0)

    dups = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_rows")))
    dup_value = dups.first()["duplicate_rows"]

    out = (stats.join(F.broadcast(quarts), "column", "left")
           .join(F.broadcast(tops), "column", "left"))
    return out.orderBy("_pos").select(
        "column",
        F.element_at(F.create_map(*[x for f in fields for x in
                                    (F.lit(f.name), F.lit(type_name(f.dataType)))]),
                     F.col("column")).alias("type"),
        "missing", "distinct", "zeros", "mean", "std", "min", "q25", "median", "q75", "max",
        "top", F.col("top_rows").cast("long").alias("top_rows"),
        F.lit(int(dup_value)).cast("long").alias("duplicate_rows"))


def describe_by(df: DataFrame, value: str, group: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per group."""
    v = F.col(value).cast("double")
    rows = df.filter(v.isNotNull() & ~F.isnan(v))
    moments = rows.groupBy(group).agg(F.count(F.lit(1)).alias("count"), F.avg(v).alias("mean"),
                                      F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                                      F.max(v).alias("max"))
    quarts = exact_quantiles(rows, value, [0.25, 0.5, 0.75], [group], ["q25", "median", "q75"])
    return moments.join(broadcast_if_small(quarts), group).select(
        group, "count", "mean", "std", "min", "q25", "median", "q75", "max")


def box_stats(df: DataFrame, value: str, group: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values within ``whisker`` IQRs, and
    the number of values outside them, per group."""
    v = F.col(value).cast("double")
    rows = df.filter(v.isNotNull() & ~F.isnan(v)).select(group, v.alias("_v"))
    q = exact_quantiles(rows, "_v", [0.25, 0.5, 0.75], [group], ["q1", "median", "q3"])
    q = q.withColumn("_lo", F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1")))
    joined = rows.join(broadcast_if_small(q), group)
    x = F.col("_v")
    return (joined.groupBy(group, "q1", "median", "q3")
            .agg(F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
                 F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
                 F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers"))
            .select(group, "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"))


def bin_index(value: Column, edges: Sequence[float], closed: str = "right") -> Column:
    """1-based bin of ``value`` over ``edges``, NULL outside.

    ``closed='right'`` gives (a, b] bins; ``closed='left'`` gives [a, b)
    bins with the last one closed on both sides.
    """
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = F.lit(float(edges[i])), F.lit(float(edges[i + 1]))
        if closed == "right":
            cond = (value > lo) & (value <= hi)
        elif i == len(edges) - 2:
            cond = (value >= lo) & (value <= hi)
        else:
            cond = (value >= lo) & (value < hi)
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr


def bin_label(lower: float, upper: float, last: bool, closed: str = "left") -> str:
    """'a to b' labels for integer bins; the last open-ended as 'over a-1'."""
    lo, hi = int(lower), int(upper)
    if last:
        return f"over {lo - 1}"
    return f"{lo} to {hi - 1}" if closed == "left" else f"{lo + 1} to {hi}"


def histogram(df: DataFrame, value: str, edges: Sequence[float], count_name: str,
              labels: Sequence[str] | None = None) -> DataFrame:
    """Counts over left-closed bins (the last closed on both sides) with
    each bin's share of all binned values; empty bins included."""
    b = bin_index(F.col(value), edges, "left")
    n_bins = len(edges) - 1
    aggs = [F.count_if(b == F.lit(i + 1)).alias(f"b{i}") for i in range(n_bins)]
    wide = df.agg(*aggs)
    total = sum((F.col(f"b{i}") for i in range(n_bins)), F.lit(0))
    labels = list(labels) if labels else [bin_label(edges[i], edges[i + 1], i == n_bins - 1)
                                          for i in range(n_bins)]
    rows = F.explode(F.array(*[F.struct(
        F.lit(i + 1).alias("bin"), F.lit(int(edges[i])).cast("long").alias("lower"),
        F.lit(int(edges[i + 1])).cast("long").alias("upper"), F.lit(labels[i]).alias("label"),
        F.col(f"b{i}").alias(count_name),
        F.try_divide(F.col(f"b{i}") * F.lit(100.0), total).alias("share"))
        for i in range(n_bins)]))
    return wide.select(rows.alias("r")).select("r.*")


def grouped_rates(df: DataFrame, keys: Sequence[str], label: str = "survived") -> DataFrame:
    """Rows, positives and their rate per key combination."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("passengers"), F.sum(label).cast("long").alias("survivors"))
            .withColumn("rate", F.col("survivors") / F.col("passengers")))


def binned_rates(df: DataFrame, key: str, value: str, edges: Sequence[float],
                 label: str = "survived") -> DataFrame:
    """Rows, positives and rate per key and right-closed bin, every bin
    present for every key (rate NULL for an empty bin)."""
    b = bin_index(F.col(value), edges, "right")
    n_bins = len(edges) - 1
    aggs = []
    for i in range(n_bins):
        hit = b == F.lit(i + 1)
        aggs += [F.count_if(hit).alias(f"n{i}"),
                 F.coalesce(F.sum(F.when(hit, F.col(label))), F.lit(0)).alias(f"s{i}")]
    wide = df.groupBy(key).agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(i + 1).alias("bin"), F.lit(float(edges[i])).alias("lower"),
        F.lit(float(edges[i + 1])).alias("upper"),
        F.col(f"n{i}").cast("long").alias("passengers"),
        F.col(f"s{i}").cast("long").alias("survivors"),
        F.try_divide(F.col(f"s{i}").cast("double"), F.col(f"n{i}").cast("double")).alias("rate"))
        for i in range(n_bins)]))
    return wide.select(key, rows.alias("r")).select(key, "r.*")


def density_estimates(df: DataFrame, value: str, bins: int = 20, points: int = 100) -> DataFrame:
    """Equal-width density histogram and Gaussian kernel density estimate.

    Two passes: one aggregate for n, min, max and the sample deviation,
    then one aggregate holding the bin counts and one kernel sum per grid
    point as columns, so no join with a grid is needed.  The bandwidth is
    Scott's rule, ``h = s * n^(-1/5)``.
    """
    v = F.col(value).cast("double")
    vals = df.filter(v.isNotNull() & ~F.isnan(v)).select(v.alias("v"))
    s = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                 F.stddev_samp("v").alias("sd")).first()
    n, lo, hi, sd = s["n"], s["lo"], s["hi"], s["sd"]
    schema = "kind string, idx int, x double, count long, density double"
    spark = df.sparkSession
    if not n:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return vals.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit("hist").alias("kind"), F.lit(0).alias("idx"), F.lit(float(lo)).alias("x"),
            F.col("count").cast("long").alias("count"), F.lit(None).cast("double").alias("density"))
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)),
                F.lit(bins - 1)).cast("int")
    h = sd * n ** (-0.2)
    grid = [lo + j * (hi - lo) / (points - 1) for j in range(points)]
    aggs = [F.count_if(b == i).alias(f"h{i}") for i in range(bins)]
    aggs += [F.sum(F.exp(F.lit(-0.5) * F.pow((F.lit(x) - F.col("v")) / F.lit(h), 2)))
             .alias(f"k{j}") for j, x in enumerate(grid)]
    wide = vals.agg(*aggs)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    hist = [F.struct(F.lit("hist").alias("kind"), F.lit(i).alias("idx"),
                     F.lit(lo + (i + 0.5) * width).alias("x"),
                     F.col(f"h{i}").cast("long").alias("count"),
                     (F.col(f"h{i}") / F.lit(n * width)).alias("density")) for i in range(bins)]
    kde = [F.struct(F.lit("kde").alias("kind"), F.lit(j).alias("idx"), F.lit(x).alias("x"),
                    F.lit(None).cast("long").alias("count"),
                    (F.col(f"k{j}") * F.lit(norm)).alias("density")) for j, x in enumerate(grid)]
    return wide.select(F.explode(F.array(*hist, *kde)).alias("r")).select("r.*")
