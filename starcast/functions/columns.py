"""Column expressions used by the feature tables and reports.

All are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed date the sign-up tenure is measured to.
TENURE_ANCHOR = "2022-04-01"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_count(c: str | Column) -> Column:
    """Number of comma-separated pieces, no trimming: commas + 1; null -> 0.

    '' and 'None' count 1, 'a,b, c' counts 3, a repeated name each time.
    """
    c = _col(c)
    commas = F.length(c) - F.length(F.translate(c, ",", ""))
    return F.when(c.isNull(), F.lit(0)).otherwise(commas + 1).cast("long")


def map_entry_count(m: str | Column) -> Column:
    """Number of entries stored in a map; null and empty give 0."""
    m = _col(m)
    return F.when(m.isNull(), F.lit(0)).otherwise(F.size(m)).cast("long")


def map_value_sum(m: str | Column) -> Column:
    """Sum of a map's values; null or empty give 0."""
    m = _col(m)
    total = F.aggregate(F.map_values(m), F.lit(0).cast("long"), lambda acc, x: acc + x)
    return F.coalesce(total, F.lit(0).cast("long"))


def map_value_avg(m: str | Column) -> Column:
    """Sum of a map's values divided by its entry count; null or empty give 0.0."""
    m = _col(m)
    n = map_entry_count(m)
    return F.when(n > 0, map_value_sum(m) / n).otherwise(F.lit(0.0)).cast("double")


def tenure_days(c: str | Column, anchor: str = TENURE_ANCHOR) -> Column:
    """Days from a 'Y-M-D' date text to ``anchor`` (anchor minus date).

    Month and day may have one or two digits. Null for null text, for any
    extra content such as a time suffix, and for impossible dates.
    """
    c = _col(c)
    _dt.date.fromisoformat(anchor)
    shaped = c.rlike(r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}$")
    parsed = F.try_to_date(c, "y-M-d")
    days = F.datediff(F.to_date(F.lit(anchor)), parsed)
    return F.when(shaped, days).cast("long")


def category_tokens(c: str | Column) -> Column:
    """Category text split at every ', ' (no trimming, no case folding).

    Null becomes '' first, so null and '' both give [''].
    """
    return F.split(F.coalesce(_col(c), F.lit("")), ", ", -1)


def has_category(tokens: str | Column, category: str) -> Column:
    """1 if ``category`` equals one of the tokens exactly, else 0."""
    return F.array_contains(_col(tokens), F.lit(category)).cast("int")


def clamp_stars(c: str | Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Bound a score to [lo, hi] without rounding; null and NaN pass through."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(c), c)
            .when(c < lo, F.lit(float(lo)))
            .when(c > hi, F.lit(float(hi)))
            .otherwise(c).cast("double"))


def residual_columns(prediction: str | Column, truth: str | Column) -> dict[str, Column]:
    """Signed, absolute and squared error of a prediction."""
    err = (_col(prediction) - _col(truth)).cast("double")
    return {"error": err, "abs_error": F.abs(err), "sq_error": err * err}


def error_bucket(abs_error: str | Column) -> Column:
    """0..3 for [k, k+1), 4 for >= 4; null for null or NaN errors."""
    e = _col(abs_error)
    return (F.when(e.isNull() | F.isnan(e), F.lit(None).cast("int"))
            .otherwise(F.least(F.floor(e), F.lit(4)).cast("int")))
