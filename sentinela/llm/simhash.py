"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint whose bits are majority votes over the hashes of its word shingles.  To link
fingerprints at most ``d`` bits apart, each emits all variants within half that distance; two linked ones then meet
in at least one variant.  Fingerprints are made distinct first, so however many copies a text has, a variant is
shared by few of them.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sentinela.llm.columns import with_fields
from sentinela.llm.components import connected_components
from sentinela.llm.hot_keys import join_values
from sentinela.storage import write_version

BITS = 64
#: Shingles hashed before their bits are counted.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A bit is set if it is set in more than
    half of the XXH64 hashes of all shingles, repeated ones included.  Fewer words than a shingle are one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: n - 1]]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, n, CHUNK):
        hashes = [digest(joined[a : b - 1], seed) for a, b in zip(starts[k : k + CHUNK], ends[k : k + CHUNK])]
        votes += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def link(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct values of ``fingerprint`` within ``distance`` bits of each other.

    Not every linked pair has an edge of its own: those that share a variant are each linked to the least of them.
    """
    near, far = distance // 2, (distance + 1) // 2
    flips = [sum(1 << b for b in bits) for r in range(far + 1) for bits in combinations(range(BITS), r)]
    inner = sum(1 for f in flips if f.bit_count() <= near)
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    masks = F.array(*(F.lit(signed(f)).cast("long") for f in flips))
    variants = prints.select("fingerprint", F.posexplode(masks).alias("flip", "mask")).select(
        "fingerprint", (F.col("flip") < inner).alias("inner"), F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    # One within the lesser radius of a variant is within the distance of all others that share it.
    centre = F.min(F.when(F.col("inner"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    met = variants.select(F.col("fingerprint").alias("a"), centre.alias("b")).where("a != b")
    return met.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``fingerprint`` (long), ``component_id`` and ``first``.

    A component holds all documents that links lead to; its id is the least id in it (null if none has one).  ``first``
    marks one row of each component, with the least id; of repeated rows, one.  Texts without words have fingerprint 0 and
    link like any other.  Columns that have the name of a result are replaced.
    """

    @arrow_udf(returnType="fingerprint long")
    def fingerprints(text: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array([fingerprint(t, shingle_words) for t in text.to_pylist()], pa.int64())], ["fingerprint"])

    rows = with_fields(docs, fingerprints(F.col(text_col)), ["fingerprint"], drop=() if keep_text else (text_col,))
    names = [c for c in rows.columns if c.lower() not in ("fingerprint", "component_id", "first")]
    rows = write_version(
        rows.select(F.struct(*names).alias("doc"), F.col(id_col).alias("id"), "fingerprint", F.monotonically_increasing_id().alias("row")),
        "fingerprints",
    )
    best = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("best")
    prints = write_version(rows.groupBy("fingerprint").agg(best, F.count("*").alias("n")), "distinct_fingerprints")
    roots = connected_components(link(prints, distance))
    grouped = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "best", "n", F.coalesce("root", "fingerprint").alias("root")
    )
    of_root = grouped.groupBy("root").agg(F.min("best").alias("least"))
    found = write_version(grouped.join(of_root, "root").select("fingerprint", "least", "n"), "fingerprint_components")
    # Copies of one text share a fingerprint and may be a large part of all rows.
    return join_values(rows, found, "fingerprint", "n", spread_by=F.col("row")).select(
        "doc.*", "fingerprint", F.col("least.id").alias("component_id"), (F.col("row") == F.col("least.row")).alias("first")
    )
