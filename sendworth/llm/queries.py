"""Row-level reports of each operator's output on the `documents` and `pages` tables of a data directory."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.llm.frames import encode_utf8
from sendworth.llm.html_text import extract_text
from sendworth.llm.jaccard_join import link_near_duplicates
from sendworth.llm.lempel_ziv import remove_repeated_words
from sendworth.llm.mixing import balance_sources
from sendworth.llm.packing import pack
from sendworth.llm.quality import evaluate_quality
from sendworth.llm.repeated_bytes import remove_repeated_bytes
from sendworth.llm.sharding import assign_shards, record_size
from sendworth.llm.text_stats import STATISTICS, word_count
from sendworth.llm.tokens import tokenize_into_pieces
from sendworth.sources.tables import table_path

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2
SHARDS = 24


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents` (doc_id, text, lang, source, n_chars) or `pages` (page_id, url, html) table."""
    return spark.read.parquet(table_path(data_dir, table))


def build_standard_mix(doc_sizes: DataFrame) -> DataFrame:
    """Balance sources to 1.5 times the corpus size, with weights cycling through 3, 1, 2 and at most two copies."""

    def cycle_weights(sources: list[str | None]) -> list[int]:
        return list(islice(cycle(MIX_WEIGHTS), len(sources)))

    return balance_sources(doc_sizes, cycle_weights, MIX_BUDGET, MIX_MAX_COPIES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and perplexity, and whether it passes the quality filter."""
    evaluated = evaluate_quality(read_corpus(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "byte_perplexity",
        "word_perplexity",
        "band",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    mixed = build_standard_mix(
        read_corpus(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "rate", "copies"
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word counts and a checksum for each document after removing previously seen 20-word runs."""
    deduplicated = remove_repeated_words(read_corpus(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace(
            "kept_text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report byte counts and a checksum for each document after removing all repeated 200-byte substrings."""
    n_bytes = F.length(encode_utf8()).cast("bigint")
    return remove_repeated_bytes(read_corpus(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate connected component and link count."""
    return link_near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's placement in 2048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(read_corpus(spark, data_dir))
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot across 24 shards of nearly equal byte size."""
    doc_columns = (
        record_size().alias("size"),
        F.crc32(encode_utf8()).alias("text_crc32"),
        F.xxhash64(encode_utf8()).alias("content"),
    )
    sharded = assign_shards(
        read_corpus(spark, data_dir).select("doc_id", *doc_columns),
        SHARDS,
        "size",
        "content",
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )
