"""From raw documents to training shards.

Five stages run one after another, each over everything its predecessor kept: quality rules, near-duplicate removal,
benchmark decontamination, mixing of sources, and sharding.  Each takes (spark, docs, data_dir) and returns a
DataFrame, which ``run`` writes as Parquet and reads again as the next stage's documents.

Every stage takes an empty table and gives an empty one, and keeps further columns as they are, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.columns import free_name
from sentinela.llm.decontaminate import find_contamination, is_contaminated
from sentinela.llm.mixing import count_words, mix_sources, take
from sentinela.llm.quality_rules import with_quality_rules
from sentinela.llm.shards import shard_by_bytes, text_bytes
from sentinela.llm.simhash import near_duplicate_groups
from sentinela.sources.tables import table_path
from sentinela.storage import write_version

N_SHARDS = 16
#: The columns that the stages work on.
WORKED_ON = ("doc_id", "text", "source")


def _filtered(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that a stage leaves, as they were: its results may have the names of other columns, so these are packed
    away meanwhile."""
    others = [c for c in docs.columns if c not in WORKED_ON]
    if not others:
        return stage(docs).select(docs.columns)
    held = free_name(docs, "_others")
    packed = docs.select(*(c for c in docs.columns if c in WORKED_ON), F.struct(*(F.col(f"`{c}`") for c in others)).alias(held))
    return stage(packed).select(*(F.col(held)[c].alias(c) if c in others else F.col(c) for c in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule.  Null and empty texts fail; repeated rows are judged alike."""
    return _filtered(docs, lambda d: with_quality_rules(d).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the least id; of rows with that id, one.

    Texts without words, null ones included, are duplicates of each other.  A null id comes last.
    """
    return _filtered(docs, lambda d: near_duplicate_groups(d, shingle_words=3, distance=2).where("first"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text; the others, null texts too, stay as they are."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return _filtered(docs, lambda d: find_contamination(d, benchmark).where(~is_contaminated()))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document that is taken more than once appears more than once.

    Documents without a source form one of their own.  Rows with one id are taken or left together.
    """
    return _filtered(docs, lambda d: take(mix_sources(d, count_words(F.col("text")))))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document its shard and its place there, in order of id with nulls first.

    Null texts count one byte.  Rows with one id keep the order they are read in.
    """
    return shard_by_bytes(docs, N_SHARDS, text_bytes(F.col("text")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` of ``data_dir`` through all stages."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = write_version(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
