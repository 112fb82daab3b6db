"""Score document quality by weighted k-nearest neighbours over labelled examples in a latent semantic space.

Each text is a bag of terms: hashed words, character-class trigrams, word lengths, and the distances between
repeated words. The latent space comes from a truncated SVD of the examples' TF-IDF matrix.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from riskmart.llm.arrays import (
    Words,
    to_binary_array,
    flatten_to_bytes,
    offsets_to_row_indices,
)
from riskmart.llm.tables import join_facts, doc_id, doc_key, text_or_empty
from riskmart.llm.workers import map_chunks, make_text_udf
from riskmart.operators.joins import join_splitting_hot_keys
from riskmart.scratch import checkpoint

# Character classes for shape trigrams, numbered from 1; class 0 is everything else. Non-ASCII bytes count as letters.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,",
    b"!?:;'\"()-",
)
_BYTE_TO_CHAR_CLASS = sum(
    class_id * np.isin(np.arange(256), list(chars))
    for class_id, chars in enumerate(_CHAR_CLASSES, 1)
)
_WORD_TERMS = 512
_SHAPE_TERMS = 512
_LENGTH_TERMS = 24
_RECURRENCE_TERMS = 16
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + _RECURRENCE_TERMS
_TEXTS_PER_BLOCK = 128


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a row per text with the square root of each term's relative frequency within its feature group.

    An empty text produces all zeros.
    """

    def compute_frequencies(
        rows: np.ndarray, terms: np.ndarray, num_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_terms + terms, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    data, bounds = flatten_to_bytes(texts)
    char_classes = _BYTE_TO_CHAR_CLASS.astype(np.int16)[data]
    byte_rows = offsets_to_row_indices(bounds)
    within_text = byte_rows[2:] == byte_rows[:-2]
    shapes = (char_classes[:-2] << 6 | char_classes[1:-1] << 3 | char_classes[2:])[
        within_text
    ]

    words = Words.of(texts)
    hashes, rows = words.hashes(), words.rows()
    by_word = np.sort(
        hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    ).astype(np.uint32)
    current, previous = by_word[1:], by_word[:-1]
    is_repeat = (hashes[current] == hashes[previous]) & (
        rows[current] == rows[previous]
    )
    distance_bins = np.zeros(len(hashes), np.int64)
    distance_bins[current[is_repeat]] = np.minimum(
        np.frexp(current[is_repeat] - previous[is_repeat])[1], _RECURRENCE_TERMS - 1
    )
    feature_groups = [
        compute_frequencies(
            rows, (hashes % np.uint64(_WORD_TERMS)).astype(np.int64), _WORD_TERMS
        ),
        compute_frequencies(byte_rows[2:][within_text], shapes, _SHAPE_TERMS),
        compute_frequencies(
            rows,
            np.minimum(words.ends - words.starts, _LENGTH_TERMS) - 1,
            _LENGTH_TERMS,
        ),
        compute_frequencies(rows, distance_bins, _RECURRENCE_TERMS),
    ]
    return np.sqrt(np.hstack(feature_groups)).astype(np.float32)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


@dataclass(frozen=True, eq=False)
class NeighbourModel:
    """A k-NN model. ``projection`` maps term frequencies to the latent space, where ``examples`` are unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    @cached_property
    def prior(self) -> float:
        return float(self.labels.mean()) if len(self.labels) else 0.5

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest examples, weighted by cosine similarity raised to ``sharpness``.

        The exponent lets a few close examples outweigh many distant ones. Ties with the k-th neighbour are included.
        """
        scores = np.full(len(texts), self.prior)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, _TEXTS_PER_BLOCK):
            block = slice(start, start + _TEXTS_PER_BLOCK)
            cosines = (
                _normalize_rows(term_frequencies(texts[block]) @ self.projection)
                @ self.examples.T
            )
            cutoffs = np.maximum(np.partition(cosines, -k, axis=1)[:, -k] - 1e-9, 1e-9)
            rows, neighbour_indices = np.divmod(
                np.flatnonzero(cosines >= cutoffs[:, None]), len(self.labels)
            )
            weights = (
                cosines[rows, neighbour_indices] / cosines.max(axis=1)[rows]
            ) ** self.sharpness
            weighted_sums = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(cosines)
            )
            total_weights = np.bincount(rows, weights, len(cosines))
            np.divide(
                weighted_sums, total_weights, out=scores[block], where=total_weights > 0
            )
        # Round off floating-point noise, which depends on the shape of the block that a text was scored in.
        return scores.round(9)


def _example_terms(chunk: pa.RecordBatch):
    frequencies = term_frequencies(chunk["text"])
    return chunk["label"], to_binary_array(
        frequencies.ravel(), np.arange(len(chunk) + 1) * _NUM_TERMS
    )


def _collect_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the term frequencies and mean labels of the distinct labelled texts with the smallest hashes."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(avg("label").alias("label"))
    )
    labelled = join_splitting_hot_keys(
        docs.select(doc_id(), doc_key()), valid_labels, ["doc_id"]
    )
    by_text = labelled.groupBy("doc.text_hash").agg(
        F.min("doc").alias("doc"), avg("label").alias("label")
    )
    sampled = checkpoint(
        by_text.orderBy("text_hash").limit(max_examples).drop("text_hash")
    )
    texts = join_facts(
        docs.select(doc_key(), text_or_empty()), sampled, "doc", "inner"
    ).distinct()
    rows = sorted(
        map_chunks(texts, _example_terms, "label double, terms binary").collect()
    )
    frequencies = np.frombuffer(
        b"".join(row.terms for row in rows), np.float32
    ).reshape(-1, _NUM_TERMS)
    return frequencies, np.array([row.label for row in rows])


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    dimensions: int = 48,
    neighbours: int = 25,
    sharpness: float = 32,
) -> NeighbourModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``); other labels are ignored.

    At most ``max_examples`` distinct texts are sampled by hash. This bounds the data collected to the driver (4 kB
    per example) and the broadcast size (``8 * dimensions`` bytes per example). Multiple labels for the same text
    are averaged.
    """
    frequencies, targets = _collect_examples(docs, labels, max_examples)
    idf = np.log((1 + len(targets)) / (1 + np.count_nonzero(frequencies, axis=0))) + 1
    gram_matrix = np.zeros((_NUM_TERMS, _NUM_TERMS))
    blocks = np.array_split(frequencies, len(targets) // 1000 + 1)
    for block in blocks:
        tfidf = _normalize_rows(block * idf)
        gram_matrix += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    examples = _normalize_rows(np.vstack([block @ projection for block in blocks]))
    return NeighbourModel(projection, examples, targets, neighbours, sharpness)


def _vote(texts: pa.Array, model: Broadcast) -> np.ndarray:
    return model.value.scores(texts)


def quality_score(text: Column | str, model: NeighbourModel) -> Column:
    """Estimate the probability of label 1 from the text alone.

    A text with no similar examples, such as a null or empty one, gets the mean label, or 0.5 if there are no examples.
    """
    return make_text_udf(
        _vote, "double", model=SparkSession.active().sparkContext.broadcast(model)
    )(text)
