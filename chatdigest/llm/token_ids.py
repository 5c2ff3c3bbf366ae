"""Encode documents as token ids and split them into chunks that fit a training context window."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from chatdigest.llm.batches import offsets, split_words, slice_text_batches

# Each Python worker caches token ids by word, and clears the cache once it exceeds this many words.
_WORD_CACHE_SIZE = 2_000_000
_STRINGS_PER_CALL = 8192


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, window_size: int, eos_id: int
) -> DataFrame:
    """Encode each full ``text``, append ``eos_id`` and split into chunks of at most ``window_size`` ids.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian unsigned 32-bit). The tokenizer is a ``tokenizers`` JSON file, used without added
    special tokens. A null or empty text yields only the EOS id, duplicate rows yield duplicate chunks,
    and other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    can_cache_words = _encodes_words_independently(definition)
    # A worker keeps its copy of a broadcast value while its tasks use it, so the value can cache the encoder.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, and each extra thread would allocate its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = (_CachingWordEncoder if can_cache_words else _Encoder)(
                state["definition"]
            )
        for batch in slice_text_batches(batches):
            ids, counts = state["encoder"].encode(batch["text"].fill_null(""))
            yield _cut(
                batch["doc_id"],
                np.insert(ids, np.cumsum(counts), eos_id),
                counts + 1,
                window_size,
            )

    texts = documents.select("doc_id", "text")
    chunk_schema = StructType.fromDDL(
        "start long, length long, doc_tokens long, ids binary"
    )
    return texts.mapInArrow(
        encode_partition, StructType([texts.schema[0], *chunk_schema])
    )


class _Encoder:
    """Encodes full texts without truncation or padding."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the token count of each text."""
        id_lists = []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            strings = texts.slice(start, _STRINGS_PER_CALL).to_pylist()
            id_lists += [
                enc.ids
                for enc in self.tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.fromiter(
            map(len, id_lists), np.int64
        )


class _CachingWordEncoder(_Encoder):
    """Caches token ids by word, which is several times faster than encoding full texts."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        cache_indices = self._remember(words.distinct.cast(pa.large_string()))
        id_lists = self.ids.take(cache_indices).take(words.entry)
        counts = np.bincount(
            words.row, id_lists.value_lengths().to_numpy(), len(texts)
        ).astype(np.int64)
        return id_lists.flatten().to_numpy(), counts

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if len(self.words) > _WORD_CACHE_SIZE:
            self.words, self.ids = self.words[:0], self.ids[:0]
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        ids, counts = super().encode(words.take(misses))
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.ids = pa.concat_arrays(
            [self.ids, pa.LargeListArray.from_arrays(offsets(counts), ids)]
        )
        return cache_indices


def _encodes_words_independently(definition: str) -> bool:
    """Check whether the tokenizer marks word ends and drops whitespace, making a word's ids context-independent."""
    probe = " One word's  end,\nthe next\t1 \r\n\x0b\x0c!"
    encoder = _Encoder(definition)
    ids_match = np.array_equal(
        encoder.encode(pa.array([probe]))[0], encoder.encode(pa.array(probe.split()))[0]
    )
    return ids_match and bool(json.loads(definition)["model"].get("end_of_word_suffix"))


def _cut(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, window_size: int
) -> pa.RecordBatch:
    chunk_counts = -(-counts // window_size)
    rows = np.repeat(np.arange(len(counts)), chunk_counts)
    start = (np.arange(len(rows)) - offsets(chunk_counts)[rows]) * window_size
    length = np.minimum(counts[rows] - start, window_size)
    buffers = [None, pa.py_buffer(offsets(length * ids.itemsize)), pa.py_buffer(ids)]
    packed = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
        pa.binary()
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": start,
            "length": length,
            "doc_tokens": counts[rows],
            "ids": packed,
        }
    )
