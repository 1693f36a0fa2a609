"""Quality rules for documents: length, symbols and repeated text.

Repetition is measured in characters.  Rolling hashes find, within each text, the word runs of several lengths
that occur twice or more; the share of word characters inside them, and inside repeated lines, is held against
one threshold for each length.  Every text is measured whole, in NumPy over Arrow batches, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sentinela.llm import words as W
from sentinela.llm.columns import with_fields

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words")


@dataclass(frozen=True)
class Rules:
    """Limits that a document must keep to.  Shares are of the characters in words."""

    min_words: int = 50
    #: Share of words in three-word runs that occur twice or more.
    max_repeat_words: float = 0.5
    #: By run length in words: greatest share of characters inside runs that occur twice or more.
    max_run_chars: Mapping[int, float] = field(default_factory=lambda: {5: 0.35, 7: 0.30, 10: 0.25})
    #: Greatest share of characters in lines that repeat an earlier line.
    max_dup_line_chars: float = 0.30
    #: Greatest number of symbols for each word.
    max_symbols: float = 0.1


def _in_repeats(rolled: np.ndarray, n: int, w: W.Words, text: np.ndarray) -> np.ndarray:
    """Which words lie in a run of ``n`` words that occurs twice or more in their text."""
    whole = np.flatnonzero(text[: len(rolled)] == text[n - 1 :])  # runs that end in the text they begin in
    key = rolled[whole] ^ (text[whole].astype(np.uint64) * W.MULTIPLY)
    order = np.argsort(key)
    key = key[order]
    same = key[1:] == key[:-1]
    twice = np.zeros(len(key), bool)
    twice[1:] |= same
    twice[:-1] |= same
    at = whole[order[twice]]
    change = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + n, minlength=len(text) + 1)
    return np.cumsum(change)[:-1] > 0


def _lines(text: bytes) -> tuple[int, int, int]:
    """Lines with a word, those equal to an earlier line, and the word characters in the latter."""
    seen, total, repeats, chars = set(), 0, 0, 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            total += 1
            if line in seen:
                repeats += 1
                chars += len(b"".join(line.split()).decode("utf-8", "replace"))
            else:
                seen.add(line)
    return total, repeats, chars


def measure(column: pa.Array, run_lengths: tuple[int, ...]) -> pa.StructArray:
    """``MEASURES`` of each text, and the characters inside repeated runs of each length."""
    parts: list[list[np.ndarray]] = []
    for data, at in W.slices(column):
        w = W.split(data, at, W.NOT_SPACE)
        text, chars = w.text_of_word(), W.code_points_before(data)
        size = chars[w.end] - chars[w.start]
        inside = {n: np.zeros(len(text), bool) for n in (3, *run_lengths)}
        for n, rolled in W.windows(W.hashes(data, w), set(inside)):
            inside[n] = _in_repeats(rolled, n, w, text)
        raw = data.tobytes()
        lines = np.array([_lines(raw[a:b]) for a, b in zip(at[:-1], at[1:])], np.int64).reshape(-1, 3).T
        parts.append([
            w.per_text, W.sums(size, w.first), W.sums(SYMBOLS[data], at), *lines, W.sums(inside[3], w.first),
            *(W.sums(size * inside[n], w.first) for n in run_lengths),
        ])
    names = [*MEASURES, *(f"run_{n}_chars" for n in run_lengths)]
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def with_quality_rules(docs: DataFrame, rules: Rules = Rules(), text_col: str = "text") -> DataFrame:
    """Add the measures of each text, ``base_failed`` and ``kept``.

    ``base_failed``: too few words, or too many of them in repeated three-word runs.  ``kept``: neither that nor
    any other rule broken.  A null or empty text has no words and fails.  Columns of ``docs`` that have the name of
    a result are replaced; rows are never dropped, so repeated rows stay repeated.
    """
    lengths = tuple(sorted(rules.max_run_chars))
    fields = [*MEASURES, *(f"run_{n}_chars" for n in lengths)]

    @arrow_udf(returnType=", ".join(f"{f} long" for f in fields))
    def measured(text: pa.Array) -> pa.Array:
        return measure(text, lengths)

    out = with_fields(docs, measured(F.col(text_col)), fields)
    base = (F.col("n_words") < rules.min_words) | (F.col("n_repeat_words") > rules.max_repeat_words * F.col("n_words"))
    broken = (F.col("n_symbols") > rules.max_symbols * F.col("n_words")) | (
        F.col("dup_line_chars") > rules.max_dup_line_chars * F.col("word_chars")
    )
    for n in lengths:
        broken = broken | (F.col(f"run_{n}_chars") > rules.max_run_chars[n] * F.col("word_chars"))
    return out.withColumn("base_failed", base).withColumn("kept", ~base & ~broken)
