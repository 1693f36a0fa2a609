"""Text export files read from a folder into one row per line.

Station exports arrive as files in mixed encodings (UTF-8 or Latin-1) and
dialects.  ``read_lines`` loads each file once with the ``binaryFile`` source,
decodes it on the executors (UTF-8 when the bytes are valid UTF-8, else
ISO-8859-1), and splits it into numbered lines: the ``(file_name, line_no,
line)`` table that :mod:`sentinela.sources.stations` parses.  Files are small
(one station-year), so a whole file per row stays well inside a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, glob: str = "*.csv", recursive: bool = True, whole_path: bool = False) -> DataFrame:
    """Every line of every file under ``path`` matching ``glob``.

    Columns: file_name (base name, or the whole path if ``whole_path``), line_no (1-based), line (without the line
    break; a trailing carriage return is removed).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select("path", "content")
    )
    text = F.when(F.is_valid_utf8("content"), F.decode("content", "UTF-8")).otherwise(
        F.decode("content", "ISO-8859-1")
    )
    # One final line break ends the last line; it does not start another.
    body = F.regexp_replace(text, "\r?\n\\z", "")
    # Paths are URIs: percent-decode the base name, keeping literal '+'.
    named = F.col("path") if whole_path else F.element_at(F.split("path", "/"), -1)
    name = F.url_decode(F.replace(named, F.lit("+"), F.lit("%2B")))
    return files.select(name.alias("file_name"), F.posexplode(F.split(body, "\n")).alias("_i", "_line")).select(
        "file_name",
        (F.col("_i") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("_line", "\r$", "").alias("line"),
    )
