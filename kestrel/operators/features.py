"""Feature engineering for the passenger table.

Each fitted step is a small statistics table (medians, rates, levels,
limits) computed by an aggregate and applied with an expression or a
size-checked broadcast join, so fitting and applying both scale with the
table while the fitted state stays model-sized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import cap, extract_title, log_shift, nonzero_flag, prefix
from kestrel.operators.common import broadcast_if_small
from kestrel.operators.ordered import exact_quantiles
from kestrel.session import keep

TEXT_FEATURES = ("sex", "ticket", "cabin", "embarked", "title")
NUMERIC_FEATURES = ("pclass", "age", "sibsp", "parch", "fare", "ticket_rate", "have_child")
AGE_GROUP = ("title", "sex", "embarked", "pclass")


def distinct_passengers(df: DataFrame, key: str = "passenger_id") -> DataFrame:
    """Each passenger once: rows sharing the key are copies."""
    return df.dropDuplicates([key])


def with_title(df: DataFrame, name: str = "name") -> DataFrame:
    return df.withColumn("title", extract_title(name))


def median_of(df: DataFrame, value: str) -> float | None:
    """Exact median (mean of the two middle values) of one column."""
    row = exact_quantiles(df, value, [0.5], names=["m"]).first()
    return None if row is None else row["m"]


def fill_median(df: DataFrame, value: str) -> DataFrame:
    """NULL gets the exact median of the column's values."""
    m = median_of(df, value)
    return df.withColumn(value, F.coalesce(F.col(value), F.lit(m).cast("double")))


def fill_group_median(df: DataFrame, value: str, groups: Sequence[str],
                      out: str = "age_filled", how: str = "filled_by") -> DataFrame:
    """Fill NULLs with the exact median of their group, then with the
    median of all values after the group step.

    NULL group keys form groups of their own, so the join back is
    null-safe.  The medians table has one row per group and is broadcast
    after a size check.
    """
    groups = list(groups)
    med = keep(exact_quantiles(df, value, [0.5], groups, ["_gm"]))
    med = broadcast_if_small(med)
    cond = None
    for g in groups:
        c = df[g].eqNullSafe(med[g])
        cond = c if cond is None else cond & c
    joined = df.join(med, cond, "left").select(df["*"], med["_gm"])
    step = joined.withColumn("_after", F.coalesce(F.col(value), F.col("_gm")))
    overall = median_of(step, "_after")
    return (step.withColumn(out, F.coalesce(F.col("_after"), F.lit(overall).cast("double")))
            .withColumn(how, F.when(F.col(value).isNotNull(), F.lit("given"))
                        .when(F.col("_gm").isNotNull(), F.lit("group"))
                        .when(F.lit(overall).isNotNull(), F.lit("all")))
            .drop("_gm", "_after"))


def ticket_rates(df: DataFrame, ticket: str = "ticket", label: str = "survived",
                 min_rows: int = 2) -> DataFrame:
    """Mean label per ticket held by at least ``min_rows`` labelled rows."""
    return (df.filter(F.col(label).isNotNull())
            .groupBy(ticket)
            .agg(F.avg(F.col(label).cast("double")).alias("ticket_rate"),
                 F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= min_rows).drop("_n"))


def target_rate_encode(df: DataFrame, ticket: str = "ticket", label: str = "survived",
                       default: float = 0.5) -> DataFrame:
    """Every row gets its ticket's rate, or ``default``.

    The rate table has one row per shared ticket; a ticket holding a large
    share of rows is one row there, and the join to it is either a
    broadcast (after a size check) or a shuffle join that adaptive
    execution splits when one ticket dominates a partition.
    """
    rates = broadcast_if_small(ticket_rates(df, ticket, label))
    return (df.join(rates, ticket, "left")
            .withColumn("ticket_rate", F.coalesce(F.col("ticket_rate"), F.lit(default))))


def rates_without_fold(df: DataFrame, key: str, label: str, fold: str, folds: int, default: float = 0.5) -> DataFrame:
    """Add ``rates``: for each held-out fold the mean label of the other rows that share ``key``.

    Neither rows of the held-out fold nor the row itself count, so a rate never
    tells a row's own label; ``default`` stands where nothing is left.  Labels
    are summed per key and fold first, so a key with very many rows joins as one.
    """
    sums = df.groupBy(key).agg(*[F.struct(
        F.coalesce(F.sum(F.when(F.col(fold) != f, F.col(label))), F.lit(0)).alias("s"),
        F.count_if(F.col(fold) != f).alias("n")).alias(f"_f{f}") for f in range(folds)])
    own = lambda f, c: F.when(F.col(fold) != f, c).otherwise(0)
    rates = [F.coalesce(F.try_divide((F.col(f"_f{f}.s") - own(f, F.col(label))).cast("double"),
                                     (F.col(f"_f{f}.n") - own(f, F.lit(1))).cast("double")), F.lit(default))
             for f in range(folds)]
    return (df.join(broadcast_if_small(sums), key, "left").withColumn("rates", F.array(*rates))
            .drop(*[f"_f{f}" for f in range(folds)]))


def prepare_passengers(df: DataFrame) -> DataFrame:
    """Log fare, gap filling, ticket rate, title, capped family counts and
    short codes, each fitted on all given rows, in this order.

    The input is persisted because every fitted statistic reads it again.
    """
    p = keep(df).withColumn("fare", log_shift("fare"))
    p = fill_median(p, "fare")
    p = p.withColumn("embarked", F.coalesce(F.col("embarked"), F.lit("S")))
    p = target_rate_encode(p)
    p = with_title(p)
    p = fill_group_median(p, "age", AGE_GROUP).withColumn("age", F.col("age_filled"))
    p = p.withColumn("have_child", nonzero_flag("parch")).withColumn("parch", cap("parch"))
    p = p.withColumn("cabin", prefix("cabin", 2, "N")).withColumn("ticket", prefix("ticket", 2))
    return p.select("passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch",
                    "ticket", "fare", "cabin", "embarked", "ticket_rate", "title",
                    F.col("have_child").cast("int").alias("have_child"))


def text_levels(df: DataFrame, columns: Sequence[str] = TEXT_FEATURES) -> dict[str, list[str]]:
    """Distinct values of each text column in code-point order.

    The levels define the feature space, so they are model-sized and are
    brought to the driver; one aggregate collects them for all columns.
    """
    rows = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"),
                                                   F.col(c).alias("v")) for c in columns]))
                      .alias("p")).select("p.*").filter(F.col("v").isNotNull())
            .distinct().collect())
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        levels[r["c"]].append(r["v"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in levels.items()}


def feature_names(levels: dict[str, list[str]],
                  numeric: Sequence[str] = NUMERIC_FEATURES,
                  text: Sequence[str] = TEXT_FEATURES) -> list[str]:
    """Numeric features, then one indicator per text level but the first."""
    names = list(numeric)
    for c in text:
        names += [f"{c}_{v}" for v in levels[c][1:]]
    return names


def column_ids(names: Sequence[str]) -> list[str]:
    """Safe positional column names ``x0 .. x<F-1>`` for the features.

    Feature names carry level values (dots, slashes, spaces), so the wide
    tables use positional names and keep the readable names alongside.
    """
    return [f"x{i}" for i in range(len(names))]


def one_hot_wide(prepared: DataFrame, levels: dict[str, list[str]],
                 numeric: Sequence[str] = NUMERIC_FEATURES,
                 text: Sequence[str] = TEXT_FEATURES) -> tuple[DataFrame, list[str]]:
    """Passenger id, label and one double column per feature (``x<i>``),
    with the readable feature names in column order."""
    exprs = [F.col(c).cast("double") for c in numeric]
    for c in text:
        exprs += [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
                  for v in levels[c][1:]]
    names = feature_names(levels, numeric, text)
    ids = column_ids(names)
    return prepared.select("passenger_id", "survived",
                           *[e.alias(i) for e, i in zip(exprs, ids)]), names


def to_long(wide: DataFrame, names: Sequence[str], keep: Sequence[str] = ("passenger_id",)) -> DataFrame:
    """One row per id and feature, with the readable feature name."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(i).alias("value"))
                                for n, i in zip(names, column_ids(names))]))
    return wide.select(*keep, pairs.alias("p")).select(*keep, "p.feature", "p.value")


def minmax_limits(wide: DataFrame, ids: Sequence[str]) -> list[tuple[float | None, float | None]]:
    """Per-column min and max in one aggregate (the result is model-sized)."""
    aggs = []
    for i in ids:
        aggs += [F.min(i).alias(f"lo_{i}"), F.max(i).alias(f"hi_{i}")]
    row = wide.agg(*aggs).first()
    return [(row[f"lo_{i}"], row[f"hi_{i}"]) for i in ids]


def apply_minmax(wide: DataFrame, ids: Sequence[str],
                 limits: Sequence[tuple[float | None, float | None]]) -> DataFrame:
    """(x - min) / (max - min), dividing by 1 when max = min; no clipping."""
    scaled = {}
    for i, (lo, hi) in zip(ids, limits):
        lo = 0.0 if lo is None else float(lo)
        span = 1.0 if hi is None or float(hi) == lo else float(hi) - lo
        scaled[i] = (F.col(i) - F.lit(lo)) / F.lit(span)
    return wide.withColumns(scaled)
