"""Removal of lines that several documents share, such as menus, notices and licences.

Lines are compared by a key: the line without white space at its ends, with A-Z in lower case.  Every line is exploded
with its position and the hash of its key; documents are counted by hash, and the positions to drop are gathered for
each document, whose other lines are put together again.  All of it is built-in column functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.hot_keys import join_values
from sentinela.storage import write_version

WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z, but no other letter, in lower case."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    only_ascii = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(only_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace the text by what is left of it, and add ``n_lines`` (before dropping) and ``n_dropped``.

    A key of at least ``min_chars`` characters found in at least ``min_docs`` documents loses all its lines but those of
    the document with the least id that holds it.  Lines are what stands between ``\\n``: a null or empty text is one
    empty line, and its new text is empty.  Rows with one id count as one document, so copies of a row all keep or all
    lose a line.  Rows without an id are left as they are and do not count.  An empty table gives an empty result.  Columns
    that have the name of a result are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.xxhash64(text).alias("of"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
        .select("id", "of", "at", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        # Two hashes with different seeds, as 64 bits are too few to tell trillions of lines apart.
        .select("id", "of", "at", F.struct(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")).alias("hash"))
    )
    # Lines of one document are brought together before documents are counted, and both steps combine on the mappers.
    holders = lines.groupBy("hash", "id").agg(F.count("*").alias("n"))
    repeated = write_version(
        holders.groupBy("hash")
        .agg(F.count("*").alias("n_docs"), F.min("id").alias("first"), F.sum("n").alias("n"))
        .where(F.col("n_docs") >= min_docs)
        .select("hash", "first", "n"),
        "repeated_lines",
    )
    dropped = (
        join_values(lines, repeated, "hash", "n", spread_by=F.struct("id", "at"))
        .where("id > first")
        .groupBy(F.col("id").alias("holder"), "of")  # rows that share an id may differ in text
        .agg(F.sort_array(F.collect_set("at")).alias("at"))
    )

    doc, found, of = "doc", "found", "text_hash"
    parts = (
        docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(doc), F.col(id_col).alias(found), F.xxhash64(text).alias(of))
        .join(dropped, (F.col(found) == F.col("holder")) & (F.col(of) == F.col("of")), "left")
        .select(doc, "at", F.split(F.coalesce(F.col(doc)[text_col], F.lit("")), "\n").alias("lines"))
        # Between two cuts, and before the first and behind the last, stand the lines that stay.
        .select("*", F.concat(F.array(F.lit(-1)), F.coalesce("at", F.array().cast("array<int>")), F.array(F.size("lines"))).alias("cuts"))
    )
    stretch = lambda i: F.slice("lines", F.get("cuts", i) + 2, F.get("cuts", i + 1) - F.get("cuts", i) - 1)
    left = F.flatten(F.transform(F.sequence(F.lit(0), F.size("cuts") - 2), stretch))
    kept = F.when(F.size("cuts") == 2, F.coalesce(F.col(doc)[text_col], F.lit(""))).otherwise(F.array_join(left, "\n"))
    results = F.struct(
        kept.alias(text_col), F.size("lines").cast("long").alias("n_lines"), (F.size("cuts") - 2).cast("long").alias("n_dropped")
    )
    rows = parts.select(doc, results.alias("result"))
    names = (text_col, "n_lines", "n_dropped")
    kept_cols = [c for c in docs.columns if c.lower() not in {n.lower() for n in names}]
    return rows.select(*(F.col(doc)[c].alias(c) for c in kept_cols), *(F.col("result")[n].alias(n) for n in names))
