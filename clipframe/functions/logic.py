"""Null-aware helpers for labels and flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels whose presence anywhere in an earlier coded file excludes the epoch.
BLOCKING_LABELS = ("Eyes Closed", "No Eyes Visible", "not_annotatable", "not_annotated")
# Labels that mark a frame as impossible to code.
UNCODABLE_LABELS = ("No Eyes Visible", "not_codable")
# Annotation tasks, in the order their columns are laid out.
TASKS = ("glance", "steeringcontrol", "secondarytasks")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_space(col: str | Column) -> Column:
    """Remove leading and trailing white space: Unicode's, so no-break spaces too."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def blank_to_null(col: str | Column) -> Column:
    """Trimmed value, NULL when nothing is left or the value is NULL."""
    t = trim_space(col)
    return F.when(t != F.lit(""), t)


def is_one_of(col: str | Column, values: Iterable[str]) -> Column:
    """Two-valued membership: NULL is never a member (no NULL result)."""
    return F.coalesce(_c(col).isin(list(values)), F.lit(False))


def any3(col: str | Column) -> Column:
    """Three-valued ANY as an aggregate: true if any value is true, else NULL
    if any value is NULL, else false."""
    c = _c(col)
    return (
        F.when(F.bool_or(c), F.lit(True))
        .when(F.count(F.lit(1)) > F.count(c), F.lit(None).cast("boolean"))
        .otherwise(F.lit(False))
    )


def count_true(col: str | Column) -> Column:
    """Aggregate: number of true values."""
    return F.count_if(F.coalesce(_c(col), F.lit(False)))


def pct_half_even(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """100 * numerator / denominator rounded half to even; NULL for an empty denominator."""
    return F.bround(
        F.when(denominator > 0, numerator.cast("double") * F.lit(100.0) / denominator.cast("double")),
        digits,
    )
