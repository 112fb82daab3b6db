"""Run each operator with its production settings on a directory containing ``documents``, ``labels`` and ``pages``.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id`` and
``quality``; ``pages`` has ``page_id``, ``url`` and ``html``. The SQL constants are exact DuckDB reference queries.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from riskmart.llm.boilerplate import drop_boilerplate, html_to_text, url_host
from riskmart.llm.exact_copies import find_exact_duplicates
from riskmart.llm.jaccard_join import cluster_near_duplicates
from riskmart.llm.language import identify_languages, learn_profiles
from riskmart.llm.licence_catalogue import built_in_catalogue
from riskmart.llm.licences import scan_licences
from riskmart.llm.mixing import Source, mix_sources
from riskmart.llm.packing import pack
from riskmart.llm.quality import fit_neighbour_model, quality_score
from riskmart.llm.repeated_spans import remove_repeated_spans
from riskmart.llm.tokens import tokenize_to_pieces
from riskmart.session import apply_runtime_settings

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
REPEAT_BYTES = 400
MIN_QUALITY = 0.3

EXACT_DUPLICATES_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY normal) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(normal) AS text_sha256
FROM compared
WINDOW ranked AS (PARTITION BY normal ORDER BY points DESC, doc_id NULLS LAST)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_runtime_settings(spark).read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def learned_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Score ``text`` with a quality model trained on the labelled ``docs``, holding out the first of five folds."""
    train_labels = labels.filter(~in_fold(5, 0)).select(
        "doc_id", col("quality").alias("label")
    )
    return quality_score("text", fit_neighbour_model(docs, train_labels))


def cyclic_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each document into pieces that fit a training sequence, and add a checksum per piece."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_to_pieces(
        docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into 4096-token sequences and return their positions. Only longer documents are split."""
    return pack(
        sequence_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of each repeated 400-byte string, including the first, and summarize what remains."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES, keep_first=False
    )
    return deduplicated.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences that match a whole document or one of its paragraphs or lines."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), built_in_catalogue(spark)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one to keep among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. The ``held_out`` 20% is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    score = learned_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mixture, with at most three epochs per source."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), cyclic_weights
    ).words_taken()


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text, dropping lines found on more than 2% of its host's pages and on at least three."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", url_host("url").alias("host"), html_to_text("html").alias("text")
    )
    return drop_boilerplate(texts, "host")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on labelled documents outside the ``held_out`` 25%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predicted = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
