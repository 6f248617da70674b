"""Profiling, feature preparation and evaluation jobs over ``passengers``.

Profiling jobs read the table as stored (repeated rows included); every
other job works on distinct passengers, since rows sharing a passenger id
are copies.  The SQL constants restate each result in plain SQL for the
tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import extract_title
from kestrel.operators import features as FE
from kestrel.operators import metrics as M
from kestrel.operators import profile as PR
from kestrel.operators.splits import fold_column, split_column
from kestrel.session import cut_lineage
from kestrel.sources.tables import PASSENGERS, read_table

CATEGORICAL = ("survived", "pclass", "sex", "sibsp", "parch", "embarked")
SCORE_COLUMNS = ("pclass", "age", "sibsp", "parch", "fare")
AGE_EDGES = (0, 10, 20, 30, 40, 50, 60, 120)


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "passengers")


def _distinct(spark: SparkSession, base: str) -> DataFrame:
    return FE.distinct_passengers(_raw(spark, base))


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return _distinct(spark, base).filter(F.col("survived").isNotNull())


# --- profiling over the table as stored -------------------------------------

def passenger_table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, non-missing and distinct values of every column."""
    return PR.table_counts(_raw(spark, base))


def passenger_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values (NULL or NaN) per column and their share."""
    return PR.null_counts(_raw(spark, base))


def passenger_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per value of the categorical columns, NULL included."""
    return PR.value_counts(_raw(spark, base), CATEGORICAL)


def passenger_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type, gaps, distinct values, zeros, moments, quartiles, top value and
    duplicate rows of every column."""
    return PR.profile_table(_raw(spark, base))


# --- summaries over distinct passengers -------------------------------------

def fare_by_class_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fare distribution per class."""
    return PR.describe_by(_distinct(spark, base), "fare", "pclass")


def age_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Age quartiles, whiskers and outliers per class."""
    return PR.box_stats(_distinct(spark, base), "age", "pclass")


def survival_by_sex_age(spark: SparkSession, base: str) -> DataFrame:
    """Survival per sex and right-closed age band, all bands per sex."""
    rows = _labelled(spark, base)
    return PR.binned_rates(rows, "sex", "age", AGE_EDGES)


def survival_by_class_sex(spark: SparkSession, base: str) -> DataFrame:
    """Survival per class and sex."""
    return PR.grouped_rates(_labelled(spark, base), ["pclass", "sex"]) \
        .select("pclass", "sex", "passengers", "survivors", "rate")


def fare_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Density histogram and kernel density of ln(fare + 9)."""
    d = _distinct(spark, base).select(F.log(F.col("fare") + F.lit(9.0)).alias("v"))
    return PR.density_estimates(d, "v")


def passenger_titles(spark: SparkSession, base: str) -> DataFrame:
    """Passengers, labelled passengers and survivors per title."""
    d = _distinct(spark, base).withColumn("title", extract_title("name"))
    return (d.groupBy("title")
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.count(F.col("survived")).alias("labelled"),
                 F.coalesce(F.sum("survived"), F.lit(0)).cast("long").alias("survivors")))


def fill_age_group_median(spark: SparkSession, base: str) -> DataFrame:
    """Ages filled by group median (title, sex, port, class), then overall."""
    d = FE.with_title(_distinct(spark, base)) \
        .withColumn("embarked", F.coalesce(F.col("embarked"), F.lit("S")))
    return FE.fill_group_median(d, "age", FE.AGE_GROUP) \
        .select("passenger_id", "age", "age_filled", "filled_by")


def ticket_survival_rate(spark: SparkSession, base: str) -> DataFrame:
    """Survival rate of fellow travellers on each passenger's ticket, else 0.5."""
    return FE.target_rate_encode(_distinct(spark, base)) \
        .select("passenger_id", "ticket", "ticket_rate")


def prepare_passengers(spark: SparkSession, base: str) -> DataFrame:
    """The prepared feature table (see ``features.prepare_passengers``)."""
    return FE.prepare_passengers(_distinct(spark, base))


def prepared_features(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    """Prepared passengers as one double column per one-hot feature.

    The prepared table is checkpointed: the feature levels, the scaling
    limits and every model fit read it again, and each would otherwise
    re-analyse and re-run the whole preparation.
    """
    prepared = cut_lineage(FE.prepare_passengers(_distinct(spark, base)))
    levels = FE.text_levels(prepared)
    return FE.one_hot_wide(prepared, levels)


def one_hot_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Long table of numeric features per passenger, indicators included."""
    wide, names = prepared_features(spark, base)
    return FE.to_long(wide, names, ("passenger_id", "survived")) \
        .select("passenger_id", "survived", "feature", "value")


def scaled_features(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    """Features min-max scaled with limits fitted on labelled rows."""
    wide, names = prepared_features(spark, base)
    ids = FE.column_ids(names)
    limits = FE.minmax_limits(wide.filter(F.col("survived").isNotNull()), ids)
    return FE.apply_minmax(wide, ids, limits), names


def scale_passenger_features(spark: SparkSession, base: str) -> DataFrame:
    """Long table of scaled features per passenger."""
    wide, names = scaled_features(spark, base)
    return FE.to_long(wide, names).select("passenger_id", "feature", "value")


def passenger_split(spark: SparkSession, base: str, seed: int = 42,
                    test_share: float = 0.3) -> DataFrame:
    """Labelled passengers in a repeatable train/test split."""
    return _labelled(spark, base).select(
        "passenger_id",
        split_column(["passenger_id"], [1 - test_share, test_share], ["train", "test"], seed)
        .alias("split"))


def passenger_folds(spark: SparkSession, base: str, seed: int = 42, k: int = 5) -> DataFrame:
    """Labelled passengers in k repeatable folds."""
    return _labelled(spark, base).select("passenger_id",
                                         fold_column(["passenger_id"], k, seed).alias("fold"))


# --- evaluation of simple scores and rules ----------------------------------

def feature_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC curve of fare as a survival score."""
    return M.roc_curve(_labelled(spark, base), "fare", "survived")


def feature_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC of each numeric column used as a survival score."""
    rows = _labelled(spark, base)
    long = rows.select("survived", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("score"))
        for c in SCORE_COLUMNS])).alias("p")).select("survived", "p.*")
    return M.auc_by_group(long, "score", "survived", ["feature"]).select("feature", "auc", "rows")


def _rule(spark: SparkSession, base: str) -> DataFrame:
    return _labelled(spark, base).select(
        F.col("survived").alias("actual"),
        F.when(F.col("sex") == F.lit("female"), 1).otherwise(0).alias("predicted"))


def rule_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Confusion matrix of 'every female passenger survives'."""
    return M.confusion_matrix(_rule(spark, base), "actual", "predicted")


def rule_classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1, weighted average and accuracy of the rule."""
    return M.classification_report(rule_confusion_matrix(spark, base), [0, 1])


def fare_operating_point(spark: SparkSession, base: str, t: float = 50.0) -> DataFrame:
    """FPR and TPR of fare at the lowest threshold at or above ``t``."""
    return M.operating_point(_labelled(spark, base), "fare", "survived", t)


# ---------------------------------------------------------------------------
# The same results stated in SQL over the table ``passengers``.

_COLS = [f.name for f in PASSENGERS.fields]
_TYPES = {f.name: PR.type_name(f.dataType) for f in PASSENGERS.fields}
_NUMERIC = [c for c in _COLS if _TYPES[c] != "string"]

DISTINCT_PASSENGERS_SQL = "SELECT DISTINCT ON (passenger_id) * FROM passengers"

PASSENGER_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count({c}) AS non_null, "
    f"count(DISTINCT {c}) AS \"distinct\", CAST({len(_COLS)} AS INTEGER) AS columns FROM passengers"
    for c in _COLS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if _TYPES[c] == "double" else f"({c} IS NULL)"


PASSENGER_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS nulls, "
    f"count(*) FILTER (WHERE {_missing(c)}) / count(*) AS share FROM passengers" for c in _COLS)

PASSENGER_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM passengers GROUP BY {c}" for c in CATEGORICAL)


def _profile_row(c: str) -> str:
    t = _TYPES[c]
    clean = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if t == "double" else c
    src = f"(SELECT {clean} AS v FROM passengers)"
    if t == "string":
        num = ("NULL::BIGINT AS zeros, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, "
               "NULL::DOUBLE AS q25, NULL::DOUBLE AS median, NULL::DOUBLE AS q75, NULL::DOUBLE AS max")
        top = (f"(SELECT v FROM {src} WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS top, "
               f"(SELECT count(*) FROM {src} WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) "
               "AS top_rows")
    else:
        num = ("count(*) FILTER (WHERE v = 0) AS zeros, avg(v::DOUBLE) AS mean, stddev_samp(v::DOUBLE) AS std, "
               "min(v)::DOUBLE AS min, quantile_cont(v::DOUBLE, 0.25) AS q25, "
               "quantile_cont(v::DOUBLE, 0.5) AS median, quantile_cont(v::DOUBLE, 0.75) AS q75, "
               "max(v)::DOUBLE AS max")
        top = "NULL::VARCHAR AS top, NULL::BIGINT AS top_rows"
    return (f"SELECT '{c}' AS \"column\", '{t}' AS type, count(*) FILTER (WHERE v IS NULL) AS missing, "
            f"count(DISTINCT v) AS \"distinct\", {num}, {top}, "
            "(SELECT count(*) FROM passengers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers)) "
            f"AS duplicate_rows FROM {src}")


PASSENGER_PROFILE_SQL = " UNION ALL ".join(_profile_row(c) for c in _COLS)

FARE_BY_CLASS_SUMMARY_SQL = f"""
SELECT pclass, count(*) AS count, avg(fare) AS mean, stddev_samp(fare) AS std, min(fare) AS min,
       quantile_cont(fare, 0.25) AS q25, quantile_cont(fare, 0.5) AS median,
       quantile_cont(fare, 0.75) AS q75, max(fare) AS max
FROM ({DISTINCT_PASSENGERS_SQL}) WHERE fare IS NOT NULL AND NOT isnan(fare) GROUP BY pclass"""

AGE_BOX_STATS_SQL = f"""
WITH a AS (SELECT pclass, age FROM ({DISTINCT_PASSENGERS_SQL}) WHERE age IS NOT NULL),
q AS (SELECT pclass, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3 FROM a GROUP BY pclass),
l AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.pclass, l.q1, l.median, l.q3, min(age) FILTER (WHERE age >= lo) AS lower_whisker,
       max(age) FILTER (WHERE age <= hi) AS upper_whisker,
       count(*) FILTER (WHERE age < lo OR age > hi) AS outliers
FROM a JOIN l USING (pclass) GROUP BY l.pclass, l.q1, l.median, l.q3"""

SURVIVAL_BY_SEX_AGE_SQL = f"""
WITH p AS (SELECT * FROM ({DISTINCT_PASSENGERS_SQL}) WHERE survived IS NOT NULL),
bins AS (SELECT * FROM (VALUES (1, 0.0, 10.0), (2, 10.0, 20.0), (3, 20.0, 30.0), (4, 30.0, 40.0),
                               (5, 40.0, 50.0), (6, 50.0, 60.0), (7, 60.0, 120.0)) b(bin, lower, upper)),
grid AS (SELECT DISTINCT sex FROM p)
SELECT g.sex, CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper,
       count(p.age) AS passengers, CAST(coalesce(sum(p.survived), 0) AS BIGINT) AS survivors,
       CASE WHEN count(p.age) = 0 THEN NULL ELSE coalesce(sum(p.survived), 0) / count(p.age) END AS rate
FROM grid g CROSS JOIN bins b
LEFT JOIN p ON p.sex = g.sex AND p.age > b.lower AND p.age <= b.upper
GROUP BY g.sex, b.bin, b.lower, b.upper"""

SURVIVAL_BY_CLASS_SEX_SQL = f"""
SELECT pclass, sex, count(*) AS passengers, CAST(sum(survived) AS BIGINT) AS survivors,
       sum(survived) / count(*) AS rate
FROM ({DISTINCT_PASSENGERS_SQL}) WHERE survived IS NOT NULL GROUP BY pclass, sex"""

FARE_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT ln(fare + 9) AS v FROM ({DISTINCT_PASSENGERS_SQL}) WHERE fare IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd FROM v),
h AS (SELECT least(floor((v - lo) * 20.0 / (hi - lo)), 19) AS b, count(*) AS c
      FROM v, s WHERE hi > lo GROUP BY 1),
grid AS (SELECT range AS j FROM range(20))
SELECT 'hist' AS kind, CAST(j AS INTEGER) AS idx, lo + (j + 0.5) * (hi - lo) / 20 AS x,
       CAST(coalesce(c, 0) AS BIGINT) AS count, coalesce(c, 0) / (n * (hi - lo) / 20) AS density
FROM grid CROSS JOIN s LEFT JOIN h ON h.b = grid.j WHERE hi > lo
UNION ALL
SELECT 'kde', CAST(j AS INTEGER), lo + j * (hi - lo) / 99, NULL::BIGINT,
       sum(exp(-0.5 * pow(((lo + j * (hi - lo) / 99) - v) / (sd * pow(n, -0.2)), 2)))
         / (n * sd * pow(n, -0.2) * sqrt(2 * pi()))
FROM (SELECT range AS j FROM range(100)) g CROSS JOIN s CROSS JOIN v WHERE hi > lo
GROUP BY j, lo, hi, n, sd
UNION ALL
SELECT 'hist', 0, lo, n, NULL FROM s WHERE hi = lo"""

_TITLE_SQL = (r"CASE WHEN regexp_matches(name, '(^|\s)(\S*)\.(\s|$)') "
              r"THEN regexp_extract(name, '(^|\s)(\S*)\.(\s|$)', 2) ELSE 'Other' END")

PASSENGER_TITLES_SQL = f"""
SELECT {_TITLE_SQL} AS title, count(*) AS passengers, count(survived) AS labelled,
       CAST(coalesce(sum(survived), 0) AS BIGINT) AS survivors
FROM ({DISTINCT_PASSENGERS_SQL}) GROUP BY 1"""

_AGE_FILL_SQL = f"""
WITH p AS (SELECT *, {_TITLE_SQL} AS title, coalesce(embarked, 'S') AS port
           FROM ({DISTINCT_PASSENGERS_SQL})),
g AS (SELECT title, sex, port, pclass, median(age) AS gm FROM p GROUP BY ALL),
s AS (SELECT p.*, g.gm, coalesce(p.age, g.gm) AS after FROM p LEFT JOIN g
      ON p.title IS NOT DISTINCT FROM g.title AND p.sex IS NOT DISTINCT FROM g.sex
     AND p.port IS NOT DISTINCT FROM g.port AND p.pclass IS NOT DISTINCT FROM g.pclass),
o AS (SELECT median(after) AS om FROM s)
SELECT s.*, coalesce(after, om) AS age_filled,
       CASE WHEN age IS NOT NULL THEN 'given' WHEN gm IS NOT NULL THEN 'group'
            WHEN om IS NOT NULL THEN 'all' END AS filled_by
FROM s, o"""

FILL_AGE_GROUP_MEDIAN_SQL = f"SELECT passenger_id, age, age_filled, filled_by FROM ({_AGE_FILL_SQL})"

_TICKET_RATES_SQL = f"""
SELECT ticket, avg(survived) AS rate FROM ({DISTINCT_PASSENGERS_SQL})
WHERE survived IS NOT NULL GROUP BY ticket HAVING count(*) >= 2"""

TICKET_SURVIVAL_RATE_SQL = f"""
SELECT p.passenger_id, p.ticket, coalesce(r.rate, 0.5) AS ticket_rate
FROM ({DISTINCT_PASSENGERS_SQL}) p LEFT JOIN ({_TICKET_RATES_SQL}) r USING (ticket)"""

PREPARE_PASSENGERS_SQL = f"""
WITH a AS ({_AGE_FILL_SQL}),
f AS (SELECT median(ln(fare + 9)) AS fm FROM ({DISTINCT_PASSENGERS_SQL})),
r AS ({_TICKET_RATES_SQL})
SELECT a.passenger_id, a.survived, a.pclass, a.sex, a.age_filled AS age, a.sibsp,
       CASE WHEN a.parch > 2 THEN 3 ELSE a.parch END AS parch,
       substr(a.ticket, 1, 2) AS ticket, coalesce(ln(a.fare + 9), f.fm) AS fare,
       substr(coalesce(a.cabin, 'N'), 1, 2) AS cabin, a.port AS embarked,
       coalesce(r.rate, 0.5) AS ticket_rate, a.title,
       CASE WHEN a.parch = 0 THEN 0 ELSE 1 END AS have_child
FROM a CROSS JOIN f LEFT JOIN r USING (ticket)"""

FEATURE_ROC_CURVE_SQL = f"""
WITH p AS (SELECT fare AS s, survived AS y FROM ({DISTINCT_PASSENGERS_SQL})
           WHERE survived IS NOT NULL AND fare IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y <> 1) AS N FROM p),
d AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
      FROM p GROUP BY s)
SELECT 0 AS idx, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY s DESC) AS INTEGER), s,
       CASE WHEN N = 0 THEN NULL ELSE sum(neg) OVER (ORDER BY s DESC) / N END,
       CASE WHEN P = 0 THEN NULL ELSE sum(pos) OVER (ORDER BY s DESC) / P END
FROM d, t"""

FEATURE_AUC_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS feature,
       CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
            ELSE sum(pos * (neg_below + neg / 2.0)) / (max(P) * max(N)) END AS auc,
       CAST(max(P) + max(N) AS BIGINT) AS rows
FROM (SELECT s, pos, neg,
             coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS neg_below,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N
      FROM (SELECT CAST({c} AS DOUBLE) AS s, count(*) FILTER (WHERE survived = 1) AS pos,
                   count(*) FILTER (WHERE survived <> 1) AS neg
            FROM ({DISTINCT_PASSENGERS_SQL}) WHERE survived IS NOT NULL AND {c} IS NOT NULL
            GROUP BY 1))""" for c in SCORE_COLUMNS)

_RULE_SQL = f"""
SELECT survived AS actual, CASE WHEN sex = 'female' THEN 1 ELSE 0 END AS predicted
FROM ({DISTINCT_PASSENGERS_SQL}) WHERE survived IS NOT NULL"""

RULE_CONFUSION_MATRIX_SQL = f"""
SELECT g.a AS actual, g.p AS predicted, count(r.actual) AS passengers
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(a, p)
LEFT JOIN ({_RULE_SQL}) r ON r.actual = g.a AND r.predicted = g.p
GROUP BY g.a, g.p"""

RULE_CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({RULE_CONFUSION_MATRIX_SQL}),
k AS (SELECT cls, sum(passengers) FILTER (WHERE actual = cls AND predicted = cls) AS tp,
             sum(passengers) FILTER (WHERE predicted = cls) AS pr,
             sum(passengers) FILTER (WHERE actual = cls) AS ac
      FROM c, (VALUES (0), (1)) v(cls) GROUP BY cls),
m AS (SELECT cls, coalesce(tp / nullif(pr, 0), 0) AS p, coalesce(tp / nullif(ac, 0), 0) AS r, ac FROM k),
f AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1 FROM m),
t AS (SELECT sum(passengers) AS total,
             sum(passengers) FILTER (WHERE actual = predicted) AS correct FROM c)
SELECT CAST(cls AS VARCHAR) AS class, p AS precision, r AS recall, f1, CAST(ac AS BIGINT) AS support FROM f
UNION ALL
SELECT 'weighted avg', coalesce(sum(p * ac) / nullif(max(total), 0), 0),
       coalesce(sum(r * ac) / nullif(max(total), 0), 0), coalesce(sum(f1 * ac) / nullif(max(total), 0), 0),
       CAST(max(total) AS BIGINT) FROM f, t
UNION ALL
SELECT 'accuracy', coalesce(correct / nullif(total, 0), 0), coalesce(correct / nullif(total, 0), 0),
       coalesce(correct / nullif(total, 0), 0), CAST(total AS BIGINT) FROM t"""

FARE_OPERATING_POINT_SQL = f"""
WITH p AS (SELECT fare AS s, survived AS y FROM ({DISTINCT_PASSENGERS_SQL})
           WHERE survived IS NOT NULL AND fare IS NOT NULL)
SELECT min(s) FILTER (WHERE s >= 50.0) AS threshold,
       CASE WHEN min(s) FILTER (WHERE s >= 50.0) IS NULL THEN 0.0
            ELSE count(*) FILTER (WHERE s >= 50.0 AND y <> 1) / nullif(count(*) FILTER (WHERE y <> 1), 0)
       END AS fpr,
       CASE WHEN min(s) FILTER (WHERE s >= 50.0) IS NULL THEN 0.0
            ELSE count(*) FILTER (WHERE s >= 50.0 AND y = 1) / nullif(count(*) FILTER (WHERE y = 1), 0)
       END AS tpr,
       count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y <> 1) AS negatives
FROM p"""
