"""Detect licences by looking up digests of normalized text, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, list markers, copyright lines
and spelling variants are ignored. Any other difference prevents a match, so a modified licence is never mistaken
for the original.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    array_union,
    bool_or,
    col,
    collect_set,
    concat,
    explode_outer,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    when,
)

from riskmart.llm.tables import doc_key, text_or_empty
from riskmart.operators.joins import broadcast_if_small, join_splitting_hot_keys

# Maps each spelling variant to its canonical form, both with spaces and punctuation removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_DECORATION = r"[^\p{L}\p{N}\n]*?"
# Matches "Copyright" followed by a copyright symbol, year or placeholder, or a symbol followed by a year. Licence
# text that happens to wrap just before "copyright notice" does not match.
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|(?:\(c\)|©)[ \t]*(?:copyright|\d{4})|©)[^\n]*"
_RIGHTS_RESERVED = rf"(?:\n{_DECORATION}all rights reserved[^\p{{L}}\p{{N}}\n]*$)?"
_LIST_MARKER = r"(?:\d{1,2}|[a-z])[.)](?=[ \t]+\S)"


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list markers, and keep only letters, digits and newlines."""
    strip_pattern = (
        rf"(?md)^{_DECORATION}(?:{_COPYRIGHT_LINE}{_RIGHTS_RESERVED}|{_LIST_MARKER})"
    )
    cleaned = replace(
        regexp_replace(lower(text), strip_pattern, ""), lit(" & "), lit("and")
    )
    return regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", "")


def _digest(normalized_text: Column) -> Column:
    """Standardize spelling and return the SHA-256 digest. Expects normalized text without line breaks."""
    canonical_text = normalized_text
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        canonical_text = replace(canonical_text, lit(variant), lit(standard))
    # Searching is much faster than replacing, and most texts have nothing to replace.
    has_variant = reduce(
        or_, (normalized_text.contains(variant) for variant in EQUIVALENT_SPELLINGS)
    )
    return sha2(when(has_variant, canonical_text).otherwise(normalized_text), 256)


def _remove_line_breaks(lines: Column) -> Column:
    return array_join(split(lines, "\n"), "")


def licence_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct ``digest`` and ``licence`` pairs for a (``licence``, ``text``) catalogue, skipping blanks."""
    normalized = catalogue.select(
        "licence", _remove_line_breaks(_normalize_lines(col("text"))).alias("squeezed")
    )
    valid_entries = normalized.filter("licence IS NOT NULL AND squeezed != ''")
    return valid_entries.select(
        _digest(col("squeezed")).alias("digest"), "licence"
    ).distinct()


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document's full text, paragraphs and lines against complete catalogue entries.

    Returns ``doc_id``, ``licences`` (sorted distinct matches, empty for a null or empty text), ``licence`` (the
    matches joined with " AND ", or null) and ``is_licence_text`` (true if the whole document matches an entry).
    Only the matches are shuffled. The catalogue is counted first and broadcast if it is small enough.
    """
    normalized = docs.select(
        doc_key(), _normalize_lines(text_or_empty()).alias("lines")
    )
    segments = normalized.select(
        "doc",
        _remove_line_breaks(col("lines")).alias("whole"),
        concat(
            transform(split("lines", "\n\n"), _remove_line_breaks), split("lines", "\n")
        ).alias("parts"),
    )
    candidates = segments.select(
        "doc",
        octet_length("whole").alias("size"),
        explode_outer(array_union(array("whole"), "parts")).alias("part"),
    )
    digests = candidates.select(
        "doc",
        (octet_length("part") == col("size")).alias("is_whole"),
        _digest(col("part")).alias("found"),
    )
    # Use a null-safe join: a regular equi-join would add a null check that computes every digest twice.
    matches = digests.join(
        broadcast_if_small(licence_digests(catalogue)),
        col("found").eqNullSafe(col("digest")),
    )
    licences_by_doc = matches.groupBy("doc").agg(
        array_sort(collect_set("licence")).alias("licences"),
        bool_or("is_whole").alias("is_licence_text"),
    )
    return join_splitting_hot_keys(
        docs.select(doc_key()), licences_by_doc, ["doc"], "left"
    ).selectExpr(
        "doc.doc_id AS doc_id",
        "coalesce(licences, array()) AS licences",
        "array_join(licences, ' AND ') AS licence",
        "coalesce(is_licence_text, false) AS is_licence_text",
    )
