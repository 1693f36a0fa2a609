"""Lenient number parsing, code padding and dashboard trend rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


NULL_TOKENS = ("", "null", "-", "NA", "N/A")


def finite_or_null(c: Column | str) -> Column:
    """NaN and ±Infinity become null."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def lenient_double(s: Column | str, decimal_comma: Column | bool = False) -> Column:
    """Text to double: null tokens and unparsable text give null; with a decimal
    comma, ',' is the decimal mark.  NaN and infinities give null."""
    t = F.trim(_col(s))
    dc = decimal_comma if isinstance(decimal_comma, Column) else F.lit(decimal_comma)
    t = F.when(dc, F.translate(t, ",", ".")).otherwise(t)
    # Only plain decimal numbers count; this keeps 'NaN', 'Infinity' and '1e5x' out.
    num = F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))
    return finite_or_null(num)


def pad_code(s: Column | str, width: int = 7) -> Column:
    """Left-pad with '0' to ``width`` characters; longer text is never cut."""
    s = _col(s)
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def change_pct(prev: Column | str, last: Column | str) -> Column:
    """Percent change from ``prev`` to ``last``; from 0 it is 100 when ``last`` > 0, else 0."""
    p, l = _col(prev).cast("double"), _col(last).cast("double")
    return F.when(p == 0, F.when(l > 0, F.lit(100.0)).otherwise(F.lit(0.0))).otherwise((l - p) / p * 100.0)


def trend_label(pct: Column | str, band: float = 5.0) -> Column:
    """'alta' above +band percent, 'queda' below -band, else 'estável'."""
    p = _col(pct)
    return F.when(p > band, "alta").when(p < -band, "queda").otherwise("estável")


def round_half_up(c: Column | str) -> Column:
    """Round a non-negative or negative double to the nearest integer, halves up."""
    return F.floor(_col(c) + 0.5).cast("bigint")
