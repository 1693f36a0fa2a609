"""Week labels and epidemiological-week arithmetic as Column expressions.

Three week conventions are in use:

* ``monday_start`` – Monday-to-Sunday weeks labelled by their Monday;
* ``sunday_end``   – the same weeks labelled by their closing Sunday;
* ``sunday_start`` – Sunday-to-Saturday (epidemiological) weeks labelled by their Sunday.

A pipeline picks one convention for all of its inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_CONVENTIONS = ("monday_start", "sunday_end", "sunday_start")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def monday_start(d: Column | str) -> Column:
    """The Monday on or before ``d``."""
    d = _col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def sunday_end(d: Column | str) -> Column:
    """The Sunday on or after ``d`` (end of its Monday-to-Sunday week)."""
    return F.date_add(monday_start(d), 6)


def sunday_start(d: Column | str) -> Column:
    """The Sunday on or before ``d`` (start of its Sunday-to-Saturday week)."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_label(d: Column | str, week: str = "monday_start") -> Column:
    """Label ``d`` with one of :data:`WEEK_CONVENTIONS`."""
    if week == "monday_start":
        return monday_start(d)
    if week == "sunday_end":
        return sunday_end(d)
    if week == "sunday_start":
        return sunday_start(d)
    raise ValueError(f"unknown week convention {week!r}; use one of {WEEK_CONVENTIONS}")


def _calendar_year(year: Column | str) -> Column:
    """The year when a date can be built from it (and from the next year), else null."""
    y = _col(year)
    return F.when((y >= 1) & (y <= 9998), y)


def iso_week_monday(year: Column | str, week: Column | str) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``; null when that week does not exist."""
    y, w = _calendar_year(year), _col(week)
    jan4 = F.make_date(y, F.lit(1), F.lit(4))
    weeks_in_year = F.weekofyear(F.make_date(y, F.lit(12), F.lit(28)))
    return F.when((w >= 1) & (w <= weeks_in_year), F.date_add(monday_start(jan4), (w - 1) * 7))


def iso_rule_sunday(year: Column | str, week: Column | str) -> Column:
    """Week start by the ingestion rule: the ISO week's Monday minus one day."""
    return F.date_sub(iso_week_monday(year, week), 1)


def epi_week_start(year: Column | str, week: Column | str) -> Column:
    """Sunday starting epidemiological week ``week`` of ``year``: week 1 is the
    Sunday-to-Saturday week holding January 4.  Null when the year has no such week."""
    y, w = _calendar_year(year), _col(week)
    first = sunday_start(F.make_date(y, F.lit(1), F.lit(4)))
    next_first = sunday_start(F.make_date(y + 1, F.lit(1), F.lit(4)))
    n_weeks = F.datediff(next_first, first) / 7
    return F.when((w >= 1) & (w <= n_weeks), F.date_add(first, (w - 1) * 7))


def _epi_midweek(d: Column | str) -> Column:
    """The Wednesday of an epidemiological week, which lies in the year that the week belongs to."""
    return F.date_add(sunday_start(d), 3)


def epi_year(d: Column | str) -> Column:
    """Year of the epidemiological week that holds ``d``."""
    return F.year(_epi_midweek(d))


def epi_week(d: Column | str) -> Column:
    """Number of the epidemiological week that holds ``d``."""
    return F.floor((F.dayofyear(_epi_midweek(d)) + 6) / 7).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
