"""Jobs that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from gatehold.llm.frames import broadcast_if_small, stored
from gatehold.llm.language import LanguageFusion, TextModel
from gatehold.llm.mixing import MixtureLevel, Mixture, word_count
from gatehold.llm.near_duplicates import TensoredMinHash
from gatehold.llm.neighbours import VectorIndex
from gatehold.llm.packing import pack_documents
from gatehold.llm.personal_data import RECOGNIZERS, find_personal_data
from gatehold.llm.quality import NaiveBayesSVM, QualityModel
from gatehold.llm.repeated_lines import LineDedup
from gatehold.llm.token_files import read_token_files, write_token_files
from gatehold.llm.tokens import Vocabulary
from gatehold.runtime import scratch_folder, spread

END_ID = 1
MIN_QUALITY = 0.7
# Training mixture: curated sources, plus domain and language weights. Unlisted sources are treated
# as web text, and sources within the same domain and language are weighted equally.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7"),
    "science": ("src8",),
}
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}),
    MixtureLevel("lang", {"en": 0.55}, default=0.15),
    MixtureLevel("source"),
)


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``tables`` directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents at 85% five-word shingle similarity, keeping the first of each group."""
    return TensoredMinHash(threshold=0.85).groups(
        read_corpus_table(spark, tables, "documents")
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove runs of lines from each document that already occur earlier in the corpus."""
    return LineDedup().apply(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    )


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Identify the language of each web page using a text model trained on the documents."""
    model = TextModel.fit(read_corpus_table(spark, tables, "documents"))
    return LanguageFusion().identify(read_corpus_table(spark, tables, "pages"), model)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """List the PII spans in each document as comma-separated ``kind:start:end`` entries.

    Also return counts and a SHA-256 digest for the kinds that are reported regardless of context.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]
    return find_personal_data(_read_document_texts(spark, tables)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_join(col("spans.score").cast("array<string>"), ",").alias("scores"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for quality. Labels for a quarter of the IDs are held out."""
    model = fit_quality(read_corpus_table(spark, tables, "documents"), tables)
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = model.with_scores(_read_document_texts(spark, tables))
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding self, for each ``vec_id`` divisible by 100."""
    vectors = read_corpus_table(spark, tables, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter(col("vec_id") % 100 == 0))


def token_file_round_trip(
    spark: SparkSession,
    tables: str,
    *,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files to ``path``, read them back and checksum the token IDs."""
    path = path or scratch_folder(spark)
    vocabulary = Vocabulary.load("word_bpe_49k.json", END_ID, tokenizer_dir)
    write_token_files(read_corpus_table(spark, tables, "documents"), path, vocabulary)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Sample as many tokens as the corpus has, using the mixture weights and up to four epochs."""
    docs = with_domain(read_corpus_table(spark, tables, "documents"))
    n_tokens = word_count(col("text")).alias("n_tokens")
    token_counts = stored(docs.select("doc_id", "domain", "lang", "source", n_tokens))
    return Mixture(MIXTURE_LEVELS).select(token_counts, col("n_tokens"))


def packed_sequences(
    spark: SparkSession, tables: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents by ascending ID into 2,048-token sequences, with one row per piece."""
    docs = read_corpus_table(spark, tables, "documents")
    return piece_digests(
        pack_documents(docs, packing_vocabulary(tokenizer_dir), order_by=["doc_id"])
    )


def fit_quality(docs: DataFrame, tables: str) -> QualityModel:
    """Fit the quality model on ``docs``, excluding held-out labels."""
    labels = read_corpus_table(docs.sparkSession, tables, "labels").filter(
        ~_is_held_out()
    )
    train_labels = broadcast_if_small(
        labels.select("doc_id", col("quality").alias("label"))
    )
    return NaiveBayesSVM().fit(
        docs.select("doc_id", "text").join(train_labels, "doc_id")
    )


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from each document's source, defaulting to ``web``."""
    cases = (
        when(col("source").isin(*sources), name)
        for name, sources in CURATED_SOURCES.items()
    )
    return docs.withColumn("domain", coalesce(*cases, lit("web")))


def packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json", END_ID, tokenizer_dir)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace the token IDs of each packed piece with their CRC32 checksum."""
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def _read_document_texts(spark: SparkSession, tables: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text"), "doc_id"
    )
