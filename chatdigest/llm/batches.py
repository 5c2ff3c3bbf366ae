"""Array helpers for tasks that process Arrow batches of text."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """Dictionary-encoded words: the distinct values, plus each occurrence's dictionary index and source row."""

    distinct: pa.Array
    entry: np.ndarray
    row: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``max_bytes`` of ``text`` to limit task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
        )
        for start, end in pairwise([0, *boundaries, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)
                pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving word order. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.list_flatten(word_lists).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_ids]
    return Words(encoded.dictionary, word_ids[is_non_empty], row_indices[is_non_empty])


def code_points(strings: pa.Array, separator: str = "") -> np.ndarray:
    """Join strings with ``separator`` and return their Unicode code points. The strings must be non-null."""
    as_list = pa.LargeListArray.from_arrays([0, len(strings)], strings)
    joined = pc.binary_join(as_list, pa.scalar(separator, strings.type))[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment of a ragged array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def step_function(
    starts: Sequence[int], **values: Sequence[int]
) -> Callable[[Column | str], Column]:
    """Build a UDF that maps a number to a struct of the ``values`` at the last start less than or equal to it.

    ``starts`` must be in ascending order. Numbers below the first start wrap around to the last values.
    """
    starts, lookup_table = np.asarray(starts, np.int64), pd.DataFrame(
        values, dtype="int64"
    )

    @pandas_udf(", ".join(f"{name} bigint" for name in values))
    def lookup_values(numbers: pd.Series) -> pd.DataFrame:
        return lookup_table.iloc[
            np.searchsorted(starts, numbers.to_numpy(), side="right") - 1
        ].reset_index(drop=True)

    return lookup_values


def get_tokenizer_path(name: str) -> str:
    """Return a tokenizer's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
