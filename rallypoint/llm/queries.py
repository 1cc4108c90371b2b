"""Runnable corpus jobs: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallypoint.llm import (
    decontamination, divergence, languages, mixing, near_duplicates, page_text, quality, repeated_spans, sharding, similar_lines, token_counts, vector_codes,
)
from rallypoint.llm.stored import stored

SHARDS = 16
#: Token weights of the training mix; sources and topics not named keep their proportions.
MIX = {
    "source": {"src0": 0.2},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "topic": {f"t{k}": 1 / mixing.TOPICS for k in range(mixing.TOPICS)},
}
MIX_TOKENS = 0.6


def documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Every document's shard of 16 equally large ones, by a k-d tree over its metadata."""
    return shards_of(documents(spark, location))


def shards_of(docs: DataFrame) -> DataFrame:
    placed = sharding.shard_documents(docs, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return decontamination.contained_items(documents(spark, location), spark.read.parquet(f"{location}/benchmark.parquet"))


def sampling_rates(spark: SparkSession, location: str) -> DataFrame:
    """Every document's chance in the training mix, and whether it was drawn."""
    drawn = mixing.sampling(documents(spark, location), MIX, MIX_TOKENS)
    return drawn.select(
        "doc_id", "source", "lang", F.col("_tokens").alias("tokens"), F.col("_probability").alias("probability"), F.col("_sampled").alias("sampled")
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Every document's statistics, and whether the quality rules keep it."""
    return quality.judge_quality(documents(spark, location), spark.read.parquet(f"{location}/labels.parquet"))


def document_classes(spark: SparkSession, location: str) -> DataFrame:
    """Every document's class of near-duplicates."""
    return near_duplicates.near_duplicates(documents(spark, location))


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier in the corpus."""
    return repeated_spans.remove_repeats(documents(spark, location)).drop("kept")


def document_tokens(spark: SparkSession, location: str, ranks: str | None = None) -> DataFrame:
    """Every document's greedy token count; ``ranks`` is a rank file, by default one of ``TOKENIZER_DIR``."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(documents(spark, location), token_counts.read_ranks(ranks))


def page_languages(spark: SparkSession, location: str) -> DataFrame:
    """Every page's language, with the text of documents of known language as samples."""
    return languages.identify_languages(spark.read.parquet(f"{location}/pages.parquet"), documents(spark, location))


def repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """The lines that each document repeats, exactly or nearly, from earlier ones."""
    return similar_lines.similar_lines(documents(spark, location))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = page_text.main_text(spark.read.parquet(f"{location}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def source_differences(spark: SparkSession, location: str) -> DataFrame:
    """How far each source's use of words is from the other sources of its language, and by which terms."""
    return divergence.source_divergence(documents(spark, location))


def embedding_codes(spark: SparkSession, location: str) -> DataFrame:
    """Every vector as the hexadecimal numbers of its codebook entries, with the error by vector and by label."""
    coded, codebooks = vector_codes.compress_vectors(spark.read.parquet(f"{location}/embeddings.parquet"))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    rows = stored(coded.select("vec_id", F.concat_ws("", digits).alias("code"), "error", "label"), "vector-codes")
    labels = stored(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
