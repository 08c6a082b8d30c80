"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
only the columns of `documents`. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.llm.frames import stored
from sendworth.llm.jaccard_join import link_near_duplicates
from sendworth.llm.mixing import replicate_rows
from sendworth.llm.packing import pack
from sendworth.llm.quality import evaluate_quality
from sendworth.llm.queries import read_corpus, build_standard_mix
from sendworth.llm.repeated_bytes import remove_repeated_bytes
from sendworth.llm.text_stats import word_count
from sendworth.llm.tokens import tokenize_into_pieces
from sendworth.sources.scratch import release

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive, or outside their language's perplexity range."""
    return evaluate_quality(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster and deduplicate repeated rows.

    Documents with no words belong to no cluster and are retained.
    """
    canonical_docs = link_near_duplicates(
        docs.select(COLUMNS), count_links=False
    ).filter("is_first")
    deduped = canonical_docs.groupBy("doc_id", "text").agg(
        F.min(F.struct("lang", "source", "n_chars")).alias("rest")
    )
    return deduped.select("doc_id", "text", "rest.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring. All rows are retained, even if emptied, and nulls are preserved."""
    deduped = remove_repeated_bytes(docs.select(COLUMNS))
    cleaned = deduped.withColumn(
        "text", F.when(F.isnotnull("text"), F.col("kept_text"))
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(
        COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share. Copies keep their id, and documents with no words are dropped."""
    return replicate_rows(
        build_standard_mix(docs.select(*COLUMNS, word_count().alias("size")))
    ).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including copies, and pack the chunks into 2048-token sequences. Null text counts as empty."""
    return pack(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
