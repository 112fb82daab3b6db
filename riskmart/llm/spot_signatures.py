"""Fingerprint documents with spot signatures (SpotSigs: Theobald, Siddharth and Paepcke, 2008).

Signatures are built from the words that follow common anchor words. Articles and auxiliaries are frequent in
prose and rare in menus and adverts, so signatures anchored at them capture page content rather than boilerplate.
"""

import base64
import string
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    log,
    size,
    struct,
    transform,
    xxhash64,
)

from riskmart.executors import ship_package
from riskmart.llm.arrays import Words, counts_to_offsets, mix64, to_sorted_sets
from riskmart.llm.neighbourhoods import SimilarityConfig, cluster_by_similarity
from riskmart.llm.tables import DOC_TYPE, doc_key, text_or_empty
from riskmart.llm.workers import map_chunks, make_text_udf
from riskmart.operators.joins import join_splitting_hot_keys
from riskmart.scratch import checkpoint
from riskmart.session import apply_runtime_settings

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be
    der die das den dem des ein eine ist sind war
    le la les un une du est sont
    el los las una es son
"""
# Other function words in those languages, skipped when building a chain.
STOP_WORDS = """
    and as at by for from in it of on or that this to with
    auf für mit nicht sich und von zu
    dans de en et pour que qui sur
    con del no para por se y
"""

_SEPARATORS = np.isin(
    np.arange(256), list((string.whitespace + string.punctuation).encode())
)
# After this many words without an anchor, one word in `_FALLBACK_ANCHOR_RATE` is sampled by hash as a fallback anchor.
_ANCHORLESS_WORDS = 16
_FALLBACK_ANCHOR_RATE = 6
# A signature is 48 bits, which encode to eight Base64 characters.
_SIGNATURE_BYTES, _SIGNATURE_CHARACTERS = 6, 8


@cache
def _word_hashes(words: str) -> np.ndarray:
    return Words.of(pa.array([words.lower()])).hashes()


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Configuration for spot signature extraction.

    A signature is an anchor and the ``chain_length`` content words after it, ``distance`` content words apart.
    Words are compared in lower case, ignoring ASCII punctuation. Chains are truncated at the end of the text.
    To support lists and other languages, the first word is always an anchor and fallback anchors are sampled
    from long spans that have none. Every text with at least one word therefore has a signature.
    """

    anchors: str = ANCHORS
    stop_words: str = STOP_WORDS
    chain_length: int = 2
    distance: int = 1

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(pc.utf8_lower(texts), _SEPARATORS.take)
        hashes, row_indices = words.hashes(), words.rows()
        positions = np.arange(len(hashes))
        is_anchor_word = np.isin(hashes, _word_hashes(self.anchors))
        content_positions = np.flatnonzero(
            ~is_anchor_word & ~np.isin(hashes, _word_hashes(self.stop_words))
        )
        is_anchor = is_anchor_word | (positions == words.bounds[row_indices])
        needs_fallback = (
            positions - np.maximum.accumulate(np.where(is_anchor, positions, 0))
            > _ANCHORLESS_WORDS
        )
        anchors = np.flatnonzero(
            is_anchor
            | needs_fallback & (hashes % np.uint64(_FALLBACK_ANCHOR_RATE) == 0)
        )

        chain_starts = np.searchsorted(content_positions, anchors, "right")
        text_ends = np.searchsorted(
            content_positions, words.bounds[row_indices[anchors] + 1]
        )
        content_hashes = np.append(hashes[content_positions], np.uint64(0))
        signatures = hashes[anchors]
        for step in range(1, self.chain_length + 1):
            indices = chain_starts + step * self.distance - 1
            signatures = (
                mix64(signatures)
                + content_hashes[np.where(indices < text_ends, indices, -1)]
            )
        return to_sorted_sets(
            signatures >> np.uint64(64 - 8 * _SIGNATURE_BYTES),
            np.searchsorted(anchors, words.bounds),
        )


def _spell_signatures(texts: pa.Array, spots: SpotSignatureConfig) -> list[bytes]:
    as_bytes = (
        signatures.astype(">u8").view(np.uint8).reshape(-1, 8)
        for signatures in spots.sets(texts)
    )
    return [
        base64.b64encode(signatures[:, -_SIGNATURE_BYTES:].tobytes())
        for signatures in as_bytes
    ]


def fingerprint(
    text: Column | str, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Concatenate the text's distinct signatures in ascending order, eight characters each.

    Returns an empty string if the text is null or has no words.
    """
    return make_text_udf(_spell_signatures, "string", spots=spots)(text)


def _jaccard_similarity(
    left: bytes | None, right: bytes | None, threshold: float
) -> float | None:
    if left is None or right is None:
        return 0.0 if threshold else None
    if left == right:
        return 1.0
    min_size, max_size = sorted(
        len(encoded) // _SIGNATURE_CHARACTERS for encoded in (left, right)
    )
    if min_size / max_size < threshold:
        return 0.0
    # Compare each eight-character signature as a uint64. After sorting, shared signatures are adjacent duplicates.
    signatures = np.sort(np.frombuffer(left + right, np.uint64))
    intersection_size = np.count_nonzero(signatures[1:] == signatures[:-1])
    similarity = intersection_size / (len(signatures) - intersection_size)
    return similarity if similarity >= threshold else 0.0


def fingerprint_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Compute the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Similarities below ``threshold`` are returned as 0. Signatures are not compared when the lengths alone
    rule out reaching the threshold.
    """
    ship_package(apply_runtime_settings(SparkSession.active()))

    # Spark's array functions would allocate several objects per signature, inflating executor heap usage.
    @arrow_udf("double")
    def jaccard(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            left_batch.cast(pa.large_binary()),
            right_batch.cast(pa.large_binary()),
            strict=True,
        )
        return pa.array(
            [_jaccard_similarity(a.as_py(), b.as_py(), threshold) for a, b in pairs],
            pa.float64(),
        )

    return jaccard(left, right)


def _signature_lists(chunk: pa.RecordBatch, spots: SpotSignatureConfig):
    signature_sets = spots.sets(chunk["text"])
    offsets = counts_to_offsets(
        [len(signatures) for signatures in signature_sets]
    ).astype(np.int32)
    signature_lists = pa.ListArray.from_arrays(
        offsets, np.concatenate(signature_sets).view(np.int64)
    )
    return (
        chunk["doc"],
        [sha256(signatures).digest()[:16] for signatures in signature_sets],
        signature_lists,
    )


def cluster_by_signatures(
    docs: DataFrame,
    threshold: float = 0.7,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster documents connected by a `fingerprint_similarity` of at least ``threshold``, with no false negatives.

    Candidate pairs are pruned by length and prefix filtering. Signature sets are partitioned by size, so a match
    must be in the same or an adjacent partition. Each set is indexed only by a prefix of its rarest signatures,
    long enough that the prefixes of any two matching sets overlap.

    Texts without words form one cluster. Returns ``doc_id``, ``class_id`` (the minimum id) and ``class_size``.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    texts = docs.select(doc_key(), text_or_empty())
    schema = f"doc {DOC_TYPE}, digest binary, signatures array<long>"
    doc_signatures = checkpoint(
        map_chunks(texts, _signature_lists, schema, spots=spots)
    )
    postings = doc_signatures.select("digest", "signatures").distinct()
    postings = postings.select(
        "digest",
        size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    postings_with_counts = join_splitting_hot_keys(
        postings, postings.groupBy("signature").count(), ["signature"]
    )
    sorted_by_frequency = array_sort(collect_list(struct("count", "signature"))).alias(
        "all"
    )
    sorted_sets = postings_with_counts.groupBy("digest", "size").agg(
        sorted_by_frequency
    )

    # Lower the threshold slightly so that rounding can't prune a pair exactly at the boundary.
    ratio = threshold * (1 - 1e-9)
    prefix = F.slice(
        "all", 1, (col("size") - ceil(col("size") * ratio) + 1).cast("int")
    )
    shared = F.filter(prefix, lambda entry: entry["count"] > 1)["signature"]
    partition = floor(log("size") / -np.log(ratio))
    bucket_keys = transform(
        shared,
        lambda sig: array(xxhash64(sig, partition), xxhash64(sig, partition + 1)),
    )
    index = sorted_sets.select("digest", flatten(bucket_keys).alias("buckets"))
    sketches = join_splitting_hot_keys(
        doc_signatures.drop("signatures"), index, ["digest"], "left"
    )
    clusters = cluster_by_similarity(
        texts, sketches, SimilarityConfig(spots.sets, threshold), count_links=False
    )
    return clusters.selectExpr(
        "doc.doc_id AS doc_id", "first.doc_id AS class_id", "class_size"
    )
