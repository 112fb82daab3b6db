"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from riskmart.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from riskmart.llm.tables import doc_id, text_or_empty
from riskmart.llm.workers import in_chunks, map_chunks

_CHUNK_BYTES = 1 << 22
_CACHE_BYTES = 1 << 25


def _load_tokenizer(definition: Broadcast) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
    )


class _TextEncoder:
    """Encodes each text as little-endian 32-bit token ids."""

    def __init__(self, definition: Broadcast):
        self.tokenizer = _load_tokenizer(definition)

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _encode_text(self.tokenizer, text).tobytes()
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )


class _WordEncoder:
    """Like `_TextEncoder`, but caches token ids per word. Requires a tokenizer that encodes words independently."""

    def __init__(self, definition: Broadcast):
        # Register the newline as its own token so that it separates words and delimits their ids.
        self.tokenizer = _load_tokenizer(definition)
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.separator = self.tokenizer.token_to_id("\n")
        self.known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batches = (
            "\n".join([*words[start : start + 256].to_pylist(), ""])
            for start in range(0, len(words) + 1, 256)
        )
        ids = np.concatenate([_encode_text(self.tokenizer, batch) for batch in batches])
        end_offsets = np.flatnonzero(ids == self.separator) - np.arange(len(words))
        return to_binary_array(
            ids[ids != self.separator], np.append(0, end_offsets)
        ).cast(pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        dict_indices = pc.index_in(
            self.known["word"], value_set=dict_encoded.dictionary
        )
        hits = dict_indices.drop_null().to_numpy()
        cached_ids = self.known["ids"].filter(dict_indices.is_valid())
        misses = np.delete(np.arange(len(dict_encoded.dictionary)), hits)
        new_words = dict_encoded.dictionary.take(misses)
        new_ids = self._encode_words(new_words)
        # Frequent words tend to appear early, so a full cache needs no eviction.
        if len(misses) and self.known.nbytes < _CACHE_BYTES:
            self.known = pa.concat_tables(
                [self.known, pa.table([new_words, new_ids], schema=self.known.schema)]
            )
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: Broadcast, by_word: bool) -> _TextEncoder | _WordEncoder:
    return _WordEncoder(definition) if by_word else _TextEncoder(definition)


def _tokenize(
    chunk: pa.RecordBatch,
    definition: Broadcast,
    by_word: bool,
    end_id: int,
    capacity: int,
):
    encoded = _get_encoder(definition, by_word).encode(chunk["text"])
    end_bytes = end_id.to_bytes(4, "little")
    ids = np.frombuffer(end_bytes.join([*encoded.to_pylist(), b""]), "<u4")
    n_tokens = pc.binary_length(encoded).to_numpy() // 4 + 1
    n_pieces = -(-n_tokens // capacity)
    rows = offsets_to_row_indices(counts_to_offsets(n_pieces))
    pieces = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(capacity, n_tokens[rows] - pieces * capacity)
    return (
        chunk["doc_id"].take(rows),
        pieces,
        pieces * capacity,
        lengths,
        to_binary_array(ids, counts_to_offsets(lengths)),
    )


def tokenize_to_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split sequences longer than ``capacity`` into pieces of that length.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only ``end_id``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, read on the driver. Enable ``by_word`` only if the tokenizer
    discards whitespace and encodes words independently. Each distinct word is then tokenized once and cached,
    which produces the same ids several times faster.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return map_chunks(
        docs.select(doc_id(), text_or_empty()),
        _tokenize,
        "doc_id long, piece int, start long, length long, ids binary",
        partial(in_chunks, chunk_bytes=_CHUNK_BYTES),
        definition=docs.sparkSession.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        ),
        by_word=by_word,
        end_id=end_id,
        capacity=capacity,
    )
