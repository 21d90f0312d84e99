"""Column expressions used across the pipelines.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Unicode white space: ASCII controls \t \n \v \f \r, NEL and every space,
# line and paragraph separator (the Unicode White_Space property).
_WS = r"[\s\x{0B}\x{85}\p{Z}]"
_EDGE_WHITESPACE = rf"^{_WS}+|{_WS}+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs, no-break spaces
    included); inner text and case stay as they are; NULL stays NULL."""
    return F.regexp_replace(col(c), _EDGE_WHITESPACE, "")


def normalize_name(c: str | Column) -> Column:
    """Trim, collapse inner white-space runs to one space and lower-case."""
    return F.lower(F.regexp_replace(clean_name(c), rf"{_WS}+", " "))


def is_presence(amount: str | Column, value: int = 1) -> Column:
    """True exactly when the amount equals ``value``; NULL gives false."""
    return F.coalesce(col(amount) == F.lit(value), F.lit(False))


def is_subsampled(distance: str | Column, full: float = 30.0) -> Column:
    """True when less than a full transect was surveyed; NULL gives false."""
    return F.coalesce(col(distance) < F.lit(full), F.lit(False))


def in_group(value: str | Column, names: Iterable[str]) -> Column:
    """Exact, case-sensitive membership; NULL gives false."""
    return F.coalesce(col(value).isin(list(names)), F.lit(False))


def recode(code: str | Column, mapping: Sequence[tuple[str, str]]) -> Column:
    """Replace exact codes by their mapped value; other codes and NULL pass."""
    c = col(code)
    out = None
    for src, dst in mapping:
        out = (F.when(c == F.lit(src), F.lit(dst)) if out is None
               else out.when(c == F.lit(src), F.lit(dst)))
    return c if out is None else out.otherwise(c)


def round_half_away(x: str | Column, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals.

    Written as ``round(x * 10^d) / 10^d`` so that the result is the same on
    every engine; adding ``0.0`` turns a negative zero into a positive one.
    """
    scale = float(10 ** digits)
    return F.round(col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def band(value: str | Column, breaks: Sequence[tuple[float, str]], default: str) -> Column:
    """Label by descending inclusive lower bounds; NULL falls to ``default``."""
    v = col(value)
    out = None
    for bound, label in breaks:
        cond = v >= F.lit(bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def extrapolate(x: str | Column, effort: str | Column, full: float = 30.0,
                on_zero: str = "error") -> Column:
    """Scale a per-row value to a full transect: ``(x / effort) * full``.

    ``on_zero="error"`` fails the job on a zero effort with a non-NULL value;
    ``on_zero="null"`` yields NULL instead.
    """
    xv = col(x).cast("double")
    ev = col(effort).cast("double")
    if on_zero == "error":
        # Explicit, so the job fails whatever the session's ANSI setting.
        ratio = F.when(xv.isNotNull() & (ev == F.lit(0.0)), F.raise_error(
            F.lit("zero surveyed distance on a row with a value to extrapolate")
        ).cast("double")).otherwise(F.try_divide(xv, ev))
    elif on_zero == "null":
        ratio = F.try_divide(xv, ev)
    else:
        raise ValueError(f"on_zero must be 'error' or 'null', not {on_zero!r}")
    return ratio * F.lit(float(full))


def density(total: str | Column, effort: str | Column) -> Column:
    """Unrounded ratio total / effort; NULL when effort is 0 or NULL."""
    return F.try_divide(col(total).cast("double"), col(effort).cast("double"))


def pielou(h: str | Column, richness: str | Column, digits: int = 4) -> Column:
    """Pielou evenness H' / ln(S), 0.0 when S <= 1."""
    s = col(richness)
    return F.when(s <= F.lit(1), F.lit(0.0)).otherwise(
        round_half_away(col(h) / F.ln(s.cast("double")), digits))


def hill_1d(h: str | Column, digits: int = 4) -> Column:
    """Hill number of order one, exp(H')."""
    return round_half_away(F.exp(col(h)), digits)


# ---------------------------------------------------------------------------
# Exact means.
#
# A mean of values that are themselves rounded often lands exactly on a half,
# and a floating-point mean then rounds either way depending on summation
# order. These helpers sum the values as decimals (exact, order independent)
# and round the exact quotient half away from zero with integer division.
# They are split into a partial part (sums and counts, which can be summed
# again) and a final part, so a mean can be computed over several levels of
# aggregation without losing exactness.
# ---------------------------------------------------------------------------

def as_decimal(x: str | Column, scale: int, integer_digits: int = 8) -> Column:
    """Cast to a decimal with ``scale`` fractional digits (half-up at that scale)."""
    return col(x).cast(DecimalType(integer_digits + scale, scale))


def mean_parts(x: str | Column, scale: int, integer_digits: int = 8) -> tuple[Column, Column]:
    """Aggregate expressions (exact decimal sum, non-NULL count) of ``x``."""
    d = as_decimal(x, scale, integer_digits)
    return F.sum(d), F.count(d)


def exact_mean_from_parts(total: str | Column, n: str | Column, digits: int) -> Column:
    """Round ``total / n`` half away from zero to ``digits``; NULL when n = 0.

    ``total`` is an exact decimal sum. With ``u = n / 10^d`` the rounded
    quotient is ``(2|total| + u) div (2u)``, an exact integral division.
    """
    t = col(total)
    cnt = col(n).cast(DecimalType(20, 0))
    unit = F.lit(f"{10.0 ** -digits:.{digits}f}").cast(DecimalType(digits + 1, digits))
    step = cnt * unit
    q = F.call_function("div", F.abs(t) + F.abs(t) + step, step + step)
    signed = F.when(t < F.lit(0), -q).otherwise(q)
    return F.when(col(n) > F.lit(0),
                  signed.cast("double") / F.lit(float(10 ** digits)) + F.lit(0.0))


def exact_mean(x: str | Column, digits: int, scale: int, integer_digits: int = 8) -> Column:
    """Aggregate: mean of non-NULL ``x`` rounded half away from zero to ``digits``.

    ``scale`` is the number of decimals the inputs are taken at (they are
    rounded half up to it first).
    """
    total, n = mean_parts(x, scale, integer_digits)
    return exact_mean_from_parts(total, n, digits)
