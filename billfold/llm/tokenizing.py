"""Batch tokenization with a word-level cache, so that each distinct word is tokenized once."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from billfold.llm.arrays import (
    to_binary_array,
    rebatch_by_text_size,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_bytes,
)
from billfold.workers import register_pickle_by_value

TEXT_BATCH_BYTES = 2**22
NEW_WORD_BYTES = 2**16
CACHE_BYTES = 2**26

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Sample text for detecting tokenizers whose tokens cross the boundaries from `find_word_starts`.
PROBE_TEXT = (
    "It's a  test, e.g. of U.S. Élan.\n\n\tin 1,000.5 ways...\r\n x;\n of the  (a)b, \n"
)


class Tokens(NamedTuple):
    """A tokenized batch. The token ids of doc_ids[i] are ids[offsets[i]:offsets[i + 1]]."""

    doc_ids: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(spark: SparkSession, build: Callable, path: str) -> Callable:
    """Return a getter for tasks that lazily calls `build` on the file's bytes, once per worker.

    Only the driver needs the file. Workers retain a broadcast value across the tasks that use it,
    so the built object and its caches are stored in that value and released with it.
    """
    register_pickle_by_value()
    state_bc = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_or_build():
        if "built" not in state_bc.value:
            state_bc.value["built"] = build(state_bc.value["content"])
        return state_bc.value["built"]

    return get_or_build


def make_document_tokenizer(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[Tokens]]:
    """Return a function that tokenizes (doc_id, text) batches and appends `end_id` to each text."""
    get_encoder = cache_per_worker(spark, TextEncoder, tokenizer_file)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
        for batch in rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            ids_with_eos = np.insert(ids.view("<u4"), offsets[1:], end_id)
            yield Tokens(
                batch["doc_id"].to_numpy(),
                ids_with_eos,
                offsets + np.arange(len(offsets)),
            )

    return tokenize


class WordCache:
    """Caches token ids by word, up to `CACHE_BYTES`."""

    def __init__(self):
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_start: np.ndarray,
        encode_words: Callable[[list[str]], pa.ListArray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split concatenated texts at `is_start` and return token ids and per-text offsets."""
        is_boundary = np.append(is_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary, encode_words).take(words.indices)
        text_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return ids.values.to_numpy(), text_offsets.astype(np.int64)

    def _look_up(self, words: pa.Array, encode_words: Callable) -> pa.ListArray:
        while self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached early.
            half = len(self.words) // 2
            self.words, self.ids = self.words[:half], self.ids[:half]
        query_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[query_idx[query_idx >= 0]] = np.flatnonzero(query_idx >= 0)

        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(misses))
        word_batches = (
            misses[idx].cast(pa.string()).to_pylist()
            for idx in slice_by_bytes(misses, NEW_WORD_BYTES)
        )
        self.ids = pa.concat_arrays([self.ids, *map(encode_words, word_batches)])
        self.words = pa.concat_arrays([self.words, misses])
        return self.ids.take(cache_idx)


class TextEncoder:
    """Encodes text with a `tokenizers` tokenizer, without adding BOS or EOS tokens.

    Byte-level tokenizers that never merge across word boundaries encode word by word through a
    `WordCache`. All others encode whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = WordCache()
        self.by_word = "ByteLevel" in str(json.loads(tokenizer_json)["pre_tokenizer"])
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " a ".join([PROBE_TEXT, *added_tokens, ""])
        self.by_word &= (
            self.encode(pa.array([probe]))[0].tolist() == self._ids([probe])[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_start = find_word_starts(data) if self.by_word else np.zeros(len(data), bool)
        return self.cache.encode(data, offsets, is_start, self._ids)

    def _ids(self, texts: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(list(map(len, ids))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.int32)
        )


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark whitespace after a visible character, and commas or periods after an ASCII letter."""
    previous, current = data[:-1], data[1:]
    is_visible = (previous > 0x20) & (previous != 0x7F)
    for byte in WIDE_SPACE_BYTES:
        is_visible[1:] &= (previous[:-1] != byte) | (previous[1:] < 0x80)
    is_space = (current == 0x20) | ((current >= 0x09) & (current <= 0x0D))
    is_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_punctuation = (current == ord(",")) | (current == ord("."))
    is_start = np.zeros(len(data), bool)
    is_start[1:] = (is_visible & is_space) | (is_letter & is_punctuation)
    return is_start
