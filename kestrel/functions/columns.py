"""Column expressions shared by the jobs.

All of these are built from ``pyspark.sql.functions`` so they compile into
whole-stage generated code; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def harmonic(a: str | Column, b: str | Column) -> Column:
    """``2 / (1/a + 1/b)``, and 0 when either input is 0.

    The operation order is kept as written so that results are the same
    doubles another engine computes from the same formula.
    """
    a, b = col(a), col(b)
    return (F.when((a == 0) | (b == 0), F.lit(0.0))
            .otherwise(F.lit(2.0) / (F.lit(1.0) / a + F.lit(1.0) / b)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den``, where 0/0 (and any division by 0) counts as 0."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def confidence_band(p: str | Column, lo: float, hi: float,
                    labels: Sequence[str] = ("negative", "neutral", "positive")) -> Column:
    """``p >= hi`` is the third label, ``p <= lo`` the first, else the middle."""
    p = col(p)
    neg, mid, pos = labels
    return (F.when(p >= F.lit(hi), F.lit(pos))
            .when(p <= F.lit(lo), F.lit(neg))
            .otherwise(F.lit(mid)))


def extract_title(name: str | Column, fallback: str = "Other") -> Column:
    """First white-space token of ``name`` that ends in '.', without the dot."""
    tokens = F.split(col(name), r"\s+")
    dotted = F.filter(tokens, lambda t: t.endswith("."))
    first = F.get(dotted, 0)
    return F.coalesce(first.substr(F.lit(1), F.length(first) - 1), F.lit(fallback))


def log_shift(c: str | Column, shift: float = 9.0) -> Column:
    """``ln(x + shift)``."""
    return F.log(col(c) + F.lit(shift))


def cap(c: str | Column, above: int = 2, value: int = 3) -> Column:
    """Values above ``above`` become ``value``; NULL stays NULL."""
    c = col(c)
    return F.when(c > F.lit(above), F.lit(value)).otherwise(c)


def nonzero_flag(c: str | Column) -> Column:
    """0 when the value is 0, else 1."""
    return F.when(col(c) == 0, F.lit(0)).otherwise(F.lit(1))


def prefix(c: str | Column, n: int = 2, missing: str | None = None) -> Column:
    """The first ``n`` characters; a NULL becomes ``missing`` first if given."""
    c = col(c)
    if missing is not None:
        c = F.coalesce(c, F.lit(missing))
    return F.substring(c, 1, n)


def release_year(title: str | Column) -> Column:
    """The four-digit year in parentheses at the end of a title, such as
    ``Blue (1937)``; NULL when the title carries none."""
    year = F.regexp_extract(col(title), r"\((\d{4})\)\s*$", 1)
    return F.when(year != F.lit(""), year.cast("int"))
