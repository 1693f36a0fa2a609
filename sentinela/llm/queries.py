"""The corpus jobs over the tables of one folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.decontaminate import find_contamination, is_contaminated
from sentinela.llm.html_text import extract_main_text
from sentinela.llm.importance import draw, with_weights
from sentinela.llm.language_model import score_documents
from sentinela.llm.mixing import count_words, mix_sources
from sentinela.llm.quality_classifier import score_quality
from sentinela.llm.quality_rules import with_quality_rules
from sentinela.llm.repeated_lines import drop_repeated_lines
from sentinela.llm.repeated_text import remove_repeats
from sentinela.llm.shards import shard_by_bytes, text_bytes
from sentinela.llm.simhash import near_duplicate_groups
from sentinela.llm.token_files import with_checksums, write_tokens
from sentinela.llm.vector_codes import codebooks_digest, encode, fit_codebooks, with_group_error
from sentinela.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "dup_line_chars", "run_5_chars", "run_7_chars", "run_10_chars",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of all documents by weight; ``taken`` counts the words the mix takes from each document."""
    docs = _table(spark, data_dir, "documents")
    mixed = mix_sources(docs.select("doc_id", "source", "text"), count_words(F.col("text")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 contiguous shards of near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", text_bytes(text).alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_by_bytes(docs, 16, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document quotes, and the documents that quote too much."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), "item_ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents: fingerprints of three-word shingles, linked at two or fewer differing bits."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle_words=3, distance=2, keep_text=False).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents as Arrow files and describe each document from what the files hold."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_tokens(_table(spark, data_dir, "documents"), path, end_id=1)
    return with_checksums(index).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document; a fifth of the labels is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    return score_quality(docs, labels, learn_from=~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by how well its words follow from their neighbours."""
    return score_documents(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte inside a 400-byte string that occurs more than once in the documents."""
    return remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines that several documents share from all but the first of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=2, min_chars=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those whose words are the words of the benchmark."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    weighted = with_weights(docs, _table(spark, data_dir, "benchmark"), keep_text=False)
    return draw(weighted, percent=10, min_words=20, seed=2024).select("doc_id", "n_features", "weight", "score", "rank")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings to eight numbers of four bits, and report how much each and each label loses."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors, parts=8, entries=16, rounds=6)
    return with_group_error(encode(vectors, books, keep_vector=False), "label", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
