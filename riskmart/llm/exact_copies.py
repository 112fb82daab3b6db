"""Find exact duplicate documents with minimal shuffle (based on Sanders, Schlag and Müller, 2013).

1. Each partition sorts its text fingerprints and sends each range, Golomb-coded, to that range's *owner* partition.
2. The owner replies to each message with a bitmap marking the fingerprints it received more than once.
3. Only these *candidates* are shuffled with their full text and grouped by byte-for-byte equality.

A unique document costs a few bytes of shuffle. Fingerprint collisions affect run time but not correctness.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from riskmart.llm import golomb
from riskmart.llm.arrays import counts_to_offsets, concat_ranges
from riskmart.llm.tables import (
    join_facts,
    doc_key,
    drop_duplicate_docs,
    get_shuffle_partitions,
    text_or_empty,
)
from riskmart.llm.workers import in_whole_groups, map_chunks, run_bounds
from riskmart.operators.joins import join_splitting_hot_keys
from riskmart.scratch import checkpoint

WHITE_SPACE = " \t\n\x0b\x0c\r"

_FINGERPRINTS_PER_OWNER = 4_000_000
# Extra fingerprint bits beyond log2(document count), giving a false positive rate of about 1 in 4096.
_SPARE_BITS = 12


def _normalize_text(ignored_chars: str) -> Column:
    text = text_or_empty()
    for character in ignored_chars:
        text = replace(text, lit(character), lit(""))
    return text


def _send_fingerprints(chunk: pa.RecordBatch, range_per_owner: int):
    """Encode one message per run of sorted fingerprints with the same owner and occurrence count."""
    fingerprints = chunk["fingerprint"].to_numpy()
    value_bounds = run_bounds(fingerprints)
    values = fingerprints[value_bounds[:-1]]
    counts = np.diff(value_bounds)
    owners = values // range_per_owner
    message_bounds = run_bounds(owners, counts)
    payloads = [
        golomb.encode(values[start:end].astype(np.uint64))
        for start, end in pairwise(message_bounds)
    ]
    starts = message_bounds[:-1]
    return (
        owners[starts],
        chunk["address"].to_numpy()[value_bounds[starts]],
        counts[starts],
        payloads,
    )


def _answer_with_bitmaps(chunk: pa.RecordBatch):
    messages = [golomb.decode(payload) for payload in chunk["text"].to_pylist()]
    sizes = [len(message) for message in messages]
    _, value_ids = np.unique(np.concatenate(messages), return_inverse=True)
    is_duplicate = (
        np.bincount(value_ids, np.repeat(chunk["copies"].to_numpy(), sizes)) > 1
    )[value_ids]
    bitmaps = [
        np.packbits(is_duplicate[start:end]).tobytes()
        for start, end in pairwise(counts_to_offsets(sizes))
    ]
    return chunk["address"], chunk["copies"], bitmaps


def _read_bitmaps(chunk: pa.RecordBatch):
    addresses = []
    for base_address, count, bitmap in zip(*chunk.to_pydict().values(), strict=True):
        set_bits = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        addresses.append(
            concat_ranges(
                base_address + set_bits * count, np.full(len(set_bits), count)
            )
        )
    return [np.concatenate(addresses)]


def _find_candidate_addresses(
    hash_index: DataFrame, fingerprint_bits: int | None
) -> DataFrame:
    """Exchange fingerprints between partitions and return the addresses of candidate duplicates.

    Within each partition, ``hash_index`` must have consecutive addresses ordered by ``hash``.
    """
    num_docs = hash_index.count()
    bits = fingerprint_bits or min(num_docs.bit_length() + _SPARE_BITS, 62)
    num_owners = max(
        get_shuffle_partitions(hash_index), num_docs // _FINGERPRINTS_PER_OWNER
    )
    fingerprint = (shiftright("hash", 64 - bits) + (1 << (bits - 1))).alias(
        "fingerprint"
    )
    messages = map_chunks(
        hash_index.select(fingerprint, "address"),
        _send_fingerprints,
        "owner int, address long, copies long, text binary",
        chunking=iter,
        range_per_owner=-(-(1 << bits) // num_owners),
    )
    bitmaps = map_chunks(
        messages.repartitionById(num_owners, "owner").sortWithinPartitions("owner"),
        _answer_with_bitmaps,
        "address long, copies long, bitmap binary",
        partial(in_whole_groups, keys=["owner"]),
    )
    source_partition = shiftright("address", 33)
    return map_chunks(
        bitmaps.repartition(source_partition),
        _read_bitmaps,
        "address long",
        chunking=iter,
    )


def _resolve_duplicate_groups(
    docs: DataFrame, ignored_chars: str, fingerprint_bits: int | None
) -> DataFrame:
    if fingerprint_bits is not None and not 1 <= fingerprint_bits <= 62:
        raise ValueError("fingerprint_bits must be from 1 to 62")
    digests = docs.select(
        doc_key(), unhex(sha2(_normalize_text(ignored_chars), 256)).alias("digest")
    )
    sorted_hashes = digests.withColumn("hash", xxhash64("digest")).sortWithinPartitions(
        "hash"
    )
    hash_index = checkpoint(
        sorted_hashes.withColumn("address", monotonically_increasing_id())
    )

    addresses = checkpoint(_find_candidate_addresses(hash_index, fingerprint_bits))
    candidate_rows = join_facts(
        hash_index.select("address", "doc"), addresses, "address", "inner"
    )
    candidate_docs = checkpoint(
        candidate_rows.groupBy("doc").agg(F.min("address").alias("first_address"))
    )

    texts = join_facts(
        docs.select(doc_key(), text_or_empty()), candidate_docs, "doc", "inner"
    )
    rank = struct(
        (-length("text")).alias("shortness"), isnull("doc.doc_id").alias("no_id"), "doc"
    )
    texts = checkpoint(
        texts.select(
            "doc",
            "first_address",
            rank.alias("rank"),
            _normalize_text(ignored_chars).alias("normal"),
        )
    )
    groups = texts.groupBy("normal").agg(
        F.min("rank")["doc"].alias("keeper"), F.count("*").alias("group_size")
    )
    members = (
        join_splitting_hot_keys(texts.drop("rank"), groups, ["normal"])
        .drop("normal")
        .distinct()
    )
    return join_facts(hash_index, checkpoint(members), "doc").selectExpr(
        "doc",
        "coalesce(keeper, doc) AS keeper",
        "coalesce(group_size, 1L) AS group_size",
        "keeper IS NULL OR keeper = doc AND address = first_address AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def find_exact_duplicates(
    docs: DataFrame,
    ignored_chars: str = WHITE_SPACE,
    fingerprint_bits: int | None = None,
) -> DataFrame:
    """Group documents whose texts are identical after removing ``ignored_chars``.

    Each group keeps the row with the most code points, breaking ties by smallest ``doc_id`` (nulls last). If rows
    tie on both id and text, exactly one is kept. Null, empty and blank texts are treated as equal.
    ``fingerprint_bits`` defaults to a value derived from the document count and does not affect the result.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the hash of the normalized text).
    """
    return _resolve_duplicate_groups(docs, ignored_chars, fingerprint_bits).selectExpr(
        "doc.doc_id AS doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITE_SPACE
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, preserving all input columns."""
    duplicates = (
        _resolve_duplicate_groups(docs, ignored_chars, None)
        .filter("NOT kept")
        .selectExpr("doc", "keeper = doc AS one_stays")
    )
    return drop_duplicate_docs(docs, checkpoint(duplicates.distinct()))
