"""Name keys and display forms for municipality names, as Spark Column expressions.

Accent removal runs inside the JVM: precomposed characters are mapped to their
base letter with ``translate`` (the table is generated once from Python's Unicode
database), and combining marks left by decomposed input are removed with a
``\\p{M}`` regular expression.  Only canonical composition (NFC), needed to keep
accents in display names, goes through an Arrow-batched pandas UDF, and callers
apply it after aggregating to distinct texts.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Any run of Unicode white space, no-break spaces included.
WS_RUN = r"(?U)\s+"


def _mark_free_table() -> tuple[str, str]:
    """Map every precomposed character whose canonical decomposition is one base
    character plus combining marks to that base character."""
    src, dst = [], []
    for cp in range(0x00C0, sys.maxunicode + 1):
        ch = chr(cp)
        dec = unicodedata.normalize("NFD", ch)
        if dec == ch:
            continue
        base = "".join(c for c in dec if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_SRC, _DST = _mark_free_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_marks(c: Column | str) -> Column:
    """Canonical decomposition with combining marks removed ('São' -> 'Sao')."""
    return F.regexp_replace(F.translate(_col(c), _SRC, _DST), r"\p{M}", "")


def trim_ws(c: Column | str) -> Column:
    """Trim any Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def canon_key(c: Column | str) -> Column:
    """Matching key of a free-text city name: accents removed, '_' read as space,
    white-space runs collapsed, trimmed, lower case."""
    s = F.translate(strip_marks(c), "_", " ")
    return F.lower(F.trim(F.regexp_replace(s, WS_RUN, " ")))


def api_slug(c: Column | str) -> Column:
    """URL slug of the API: accents removed, lower case, each single space as '_';
    a null name gives ''."""
    return F.coalesce(F.translate(F.lower(strip_marks(c)), " ", "_"), F.lit(""))


def client_slug(c: Column | str) -> Column:
    """URL slug of the dashboard: accents removed, lower case, each white-space run as '_'."""
    return F.regexp_replace(F.lower(strip_marks(c)), WS_RUN, "_")


def canon_name(c: Column | str) -> Column:
    """Accent-free, collapsed, trimmed, lower-case name (no '_' handling)."""
    return F.lower(F.trim(F.regexp_replace(strip_marks(c), WS_RUN, " ")))


def file_key(c: Column | str) -> Column:
    """File-name form: accents removed, trimmed, white-space runs as '_', then only
    ASCII letters, digits and '_' kept; case kept."""
    s = F.regexp_replace(trim_ws(strip_marks(c)), WS_RUN, "_")
    return F.regexp_replace(s, r"[^A-Za-z0-9_]", "")


def place_key(c: Column | str) -> Column:
    """Key that pairs a weather file's city with a registered name: accents removed,
    lower case, apostrophes removed, other non-alphanumeric runs as one space, trimmed."""
    s = F.regexp_replace(F.lower(strip_marks(c)), "['’]", "")
    return F.trim(F.regexp_replace(s, "[^a-z0-9]+", " "))


def title_letter_runs(c: Column | str) -> Column:
    """Write every maximal run of letters with a capital first letter and the rest
    lower case; everything else is kept ('olhos-d'água' -> "Olhos-D'Água")."""
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Canonical composition (NFC).  Apply to distinct values only."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def display_name(c: Column | str, composed: Column | None = None) -> Column:
    """Display form of a city name: NFC, '_' as space, white space collapsed and
    trimmed, letter runs title-cased; accents kept.

    ``composed`` may pass an already NFC-composed column to avoid a second UDF call.
    """
    s = composed if composed is not None else nfc(_col(c))
    s = F.trim(F.regexp_replace(F.translate(s, "_", " "), WS_RUN, " "))
    return title_letter_runs(s)
