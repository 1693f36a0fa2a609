"""Table maintenance as pure functions that return the new table.

Three write policies exist for keyed weekly tables:

* ``overwrite_upsert`` – a batch row replaces the stored row (revised weeks);
* ``coalesce_upsert``  – per column, a non-null batch value replaces the stored
  one, a null never erases a known value;
* ``insert_if_absent`` – the first writer wins; stored keys are never touched.

Each is one join on the key, planned by Spark (sort-merge for two large sides,
broadcast when one side is measured small).  The caller writes the result as a
new table version; nothing is updated in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sentinela.operators.ranking import global_row_number


def overwrite_upsert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Keys in the batch take the batch's values, nulls included; stored-only keys
    keep theirs.  An empty batch returns the stored rows."""
    b = batch.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values], F.lit(True).alias("_in_batch"))
    joined = stored.select(*keys, *values).join(b, list(keys), "full")
    return joined.select(
        *keys,
        *[
            F.when(F.col("_in_batch"), F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v)
            for v in values
        ],
    )


def coalesce_upsert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Per column, the batch value when not null, else the stored one.  Columns the
    batch lacks stay as stored."""
    present = [v for v in values if v in batch.columns]
    b = batch.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in present])
    joined = stored.select(*keys, *values).join(b, list(keys), "full")
    return joined.select(
        *keys,
        *[(F.coalesce(f"_new_{v}", v) if v in present else F.col(v)).alias(v) for v in values],
    )


def last_written(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str], skip_nulls: bool = False
) -> DataFrame:
    """For each key the ``values`` of the row that comes last by ``order``; with ``skip_nulls`` each value separately is
    the last one that is not null.  This is what writing the rows one after the other would leave."""

    def last(v: str):
        row = F.struct(*order, v)
        return F.max(F.when(F.col(v).isNotNull(), row) if skip_nulls else row)[v].alias(v)

    return rows.groupBy(*keys).agg(*[last(v) for v in values])


def insert_if_absent(
    target: DataFrame, new_rows: DataFrame, keys: Sequence[str], observation: Observation | None = None
) -> DataFrame:
    """Stored rows plus new rows whose key is absent from the target.

    ``new_rows`` must already hold one row per key.  When ``observation`` is
    given, it counts the rows actually inserted once the result is written.
    """
    inserted = new_rows.join(target.select(*keys), list(keys), "left_anti")
    if observation is not None:
        inserted = inserted.observe(observation, F.count(F.lit(1)).alias("inserted"))
    return target.unionByName(inserted.select(*target.columns))


def get_or_create_ids(dimension: DataFrame, new_keys: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """New ids for ``new_keys`` (one row per distinct ``order_col``): the greatest
    existing id plus the key's 1-based rank.  Existing ids are untouched."""
    # The greatest existing id is one scalar.
    top = dimension.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    ranked = global_row_number(new_keys, [order_col], out="_rank")
    return ranked.withColumn(id_col, (F.lit(top) + F.col("_rank")).cast("bigint")).drop("_rank")


def conform(df: DataFrame, target: StructType, fill_from: dict[str, str] | None = None) -> DataFrame:
    """Shape ``df`` to ``target``: missing columns are filled from a sibling
    (``fill_from[col]``) or null, and each column is cast to its declared type."""
    fill_from = fill_from or {}
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            c = F.col(f.name)
            if f.name in fill_from and fill_from[f.name] in df.columns:
                c = F.coalesce(c, F.col(fill_from[f.name]))
        elif f.name in fill_from and fill_from[f.name] in df.columns:
            c = F.col(fill_from[f.name])
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
