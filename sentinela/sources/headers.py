"""Finding the columns of delivered text files whose headers name the same things in different ways.

Headers are compared without accents, case and outer white space, and of several that fit the leftmost counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.functions.text import strip_marks, trim_ws
from sentinela.sources.stations import split_fields


def without_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^﻿", "")


def header_names(header: Column, separator: Column) -> Column:
    """The names of a header line in comparable form, as an array."""
    return F.transform(split_fields(without_bom(header), separator), lambda n: F.lower(strip_marks(trim_ws(n))))


def leftmost(names: Column, fits: Callable[[Column], Column]) -> Column:
    """1-based place of the leftmost name that fits; null if none does."""
    return F.nullif(F.array_position(F.transform(names, fits), F.lit(True)), F.lit(0)).cast("int")


def named(*accepted: str) -> Callable[[Column], Column]:
    return lambda n: n.isin(*accepted)


def containing(*parts: str, without: str | None = None, also: str = "") -> Callable[[Column], Column]:
    """Names that contain one of ``parts`` and ``also``, and do not contain ``without``."""

    def fits(n: Column) -> Column:
        some = F.lit(False)
        for part in parts:
            some = some | n.contains(part)
        return some & n.contains(also) & (~n.contains(without) if without else F.lit(True))

    return fits
