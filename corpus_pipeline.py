"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the document schema. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, when, xxhash64

from gatehold.llm import queries
from gatehold.llm.frames import stored
from gatehold.llm.mixing import Mixture, word_count
from gatehold.llm.near_duplicates import TensoredMinHash
from gatehold.llm.packing import pack_documents
from gatehold.llm.repeated_lines import LineDedup

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Limit mixing to one epoch so it does not reintroduce duplicates after deduplication.
MIXTURE = Mixture(queries.MIXTURE_LEVELS, corpus_share=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Drop text that is null or has no words."""
    filtered_df = queries.fit_quality(docs, sf_dir).keep(docs, queries.MIN_QUALITY)
    return filtered_df.select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence. Drop documents this empties."""
    deduped_df = LineDedup().apply(docs.select(*DOCUMENT_COLUMNS))
    is_modified = col("n_removed_lines") > 0
    n_chars = when(is_modified, length("text").cast("long")).otherwise(col("n_chars"))
    filtered_df = deduped_df.filter(~is_modified | (col("text") != ""))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return TensoredMinHash(threshold=0.8).deduplicate(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, matching the mixture weights as closely as one epoch allows."""
    candidates_df = queries.with_domain(docs.select(*DOCUMENT_COLUMNS))
    return MIXTURE.select(candidates_df, word_count(col("text"))).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents in seeded random order to interleave sources. Return one row per segment."""
    shuffle_key = xxhash64(lit(MIXTURE.seed), "doc_id")
    segments_df = pack_documents(
        docs, queries.packing_vocabulary(), order_by=[shuffle_key]
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
