"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is persisted.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``labels.parquet``. Every stage except the last returns `DOCUMENT_COLUMNS` and drops any
extra input columns. All columns are nullable, duplicate rows are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskmart.llm.boilerplate import drop_boilerplate
from riskmart.llm.jaccard_join import drop_near_duplicates
from riskmart.llm.mixing import mix_sources
from riskmart.llm.packing import pack
from riskmart.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    cyclic_weights,
    learned_quality,
    read_table,
    sequence_pieces,
)
from riskmart.scratch import create_scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null or empty text gets the training examples' average score."""
    score = learned_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.select(DOCUMENT_COLUMNS).filter(score >= MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines. All documents are retained, even if their text becomes empty.

    Duplicates count as one page, so heavily duplicated text reaches the next stage instead of being removed.
    """
    return _recompute_n_chars(
        drop_boilerplate(docs.select(DOCUMENT_COLUMNS), "source", count_copies=False)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, preserving the total word count.

    A document appears once for each pass that samples it, with its original ID, and is split at the boundaries
    between sampled and unsampled blocks. Documents with no words are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return _recompute_n_chars(mix_sources(docs, cyclic_weights).passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every piece of every document with its token IDs and its position in the packed sequences.

    Use ``packing.assemble_sequences`` to get one row per sequence. Null or empty text yields only the end token.
    """
    return pack(sequence_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
