"""Identify languages by the rank order of frequent character n-grams (Cavnar and Trenkle, 1994)."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    isnotnull,
    row_number,
    struct,
)

from riskmart.llm.tables import doc_id, text_or_empty
from riskmart.llm.workers import in_chunks, map_chunks

UNDETERMINED = "und"

_SPACE = 0x20
# Three 21-bit code points fit in a long, so each n-gram packs into a collision-free key.
_CODE_POINT_BITS = 21
_COUNT_CHUNK_BYTES = 1 << 22


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: a letter mask, and a map replacing all but letters and marks with a space."""
    code_points = range(sys.maxunicode + 1)
    categories = np.frombuffer(
        "".join(unicodedata.category(chr(cp))[0] for cp in code_points).encode(), "S1"
    )
    return categories == b"L", np.where(
        np.isin(categories, [b"L", b"M"]),
        np.arange(len(categories), dtype=np.int32),
        _SPACE,
    )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character 1-, 2- and 3-grams of the lowercased, space-padded words, and their counts.

    N-grams are packed into integers and sorted ascending. A text with no letters has no n-grams.
    """
    is_letter, char_map = _build_char_tables()
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    if not is_letter[code_points].any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    unigrams = char_map[code_points].astype(np.int64)
    in_word = unigrams != _SPACE
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    ngrams = np.concatenate(
        [
            unigrams[in_word],
            bigrams[in_word[:-1] | in_word[1:]],
            trigrams[in_word[1:-1]],
        ]
    )
    return np.unique(ngrams, return_counts=True)


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams for each language, in descending order of frequency."""

    ngrams: dict[str, list[int]]
    size: int

    @cached_property
    def _ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted n-gram vocabulary and each n-gram's rank per language (-1 if absent).

        The last entry is a sentinel for out-of-vocabulary n-grams.
        """
        vocab = np.array(
            sorted(
                {ngram for ngrams in self.ngrams.values() for ngram in ngrams}
                | {2**63 - 1}
            )
        )
        ranks = np.full((len(vocab), len(self.ngrams)), -1, np.int32)
        for column, ngrams in enumerate(self.ngrams.values()):
            ranks[np.searchsorted(vocab, ngrams), column] = np.arange(len(ngrams))
        return vocab, ranks

    def closest(self, text: str) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its relative margin over the runner-up."""
        ngrams, counts = ngram_counts(text)
        if not len(ngrams) or not self.ngrams:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        vocab, ranks = self._ranks
        indices = np.searchsorted(vocab, profile)
        lang_ranks = ranks[np.where(vocab[indices] == profile, indices, -1)]
        distances = np.where(
            lang_ranks < 0,
            self.size,
            np.abs(lang_ranks - np.arange(len(profile))[:, None]),
        ).sum(axis=0)
        best, second_best = np.sort(np.append(distances, len(profile) * self.size))[:2]
        return list(self.ngrams)[distances.argmin()], (
            1 - best / second_best if second_best else 0.0
        )


def _count_ngrams(chunk: pa.RecordBatch):
    ngrams, counts = zip(*map(ngram_counts, chunk["text"].to_pylist()), strict=True)
    languages = chunk["lang"].dictionary_encode()
    lang_ids = np.repeat(
        languages.indices.to_numpy(), [len(doc_ngrams) for doc_ngrams in ngrams]
    )
    table = pa.table(
        {"lang": lang_ids, "gram": np.concatenate(ngrams), "n": np.concatenate(counts)}
    )
    totals = table.group_by(["lang", "gram"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return (
        languages.dictionary.take(totals["lang"].to_numpy()),
        totals["gram"].to_numpy(),
        totals["n_sum"].to_numpy(),
    )


def learn_profiles(
    labelled_docs: DataFrame, size: int = 400, max_languages: int = 500
) -> LanguageProfiles:
    """Build language profiles from the n-gram counts of every ``text`` with a non-null ``lang``.

    Keeps the top ``size`` n-grams per language, breaking ties by packed n-gram value. Raises ``ValueError`` if
    there are more than ``max_languages`` languages.
    """
    counts = map_chunks(
        labelled_docs.filter(isnotnull("lang")).select("lang", text_or_empty()),
        _count_ngrams,
        "lang string, gram long, n long",
        partial(in_chunks, chunk_bytes=_COUNT_CHUNK_BYTES),
    )
    rank = (
        row_number()
        .over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
        .alias("rank")
    )
    top_ngrams = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("*", rank)
        .filter(col("rank") <= size)
    )
    ranked_ngrams = array_sort(collect_list(struct("rank", "gram")))["gram"]
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    return LanguageProfiles(dict(profiles), size)


def _identify(chunk: pa.RecordBatch, profiles: Broadcast):
    return chunk["doc_id"], *zip(
        *map(profiles.value.closest, chunk["text"].to_pylist()), strict=True
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred``, and a ``score`` from 0 (a tie) to 1.

    An n-gram missing from a profile incurs a penalty equal to the profile size. Ties are broken by language name.
    Null texts and texts with no letters are labelled `und` with score 0, as are all texts if there are no profiles.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    texts = docs.select(doc_id(), text_or_empty())
    return map_chunks(
        texts,
        _identify,
        "doc_id long, lang_pred string, score double",
        profiles=broadcast_profiles,
    )
