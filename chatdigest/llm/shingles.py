"""Build sets of hashed word shingles for the Jaccard similarity join."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chatdigest.llm.batches import mix64, offsets, split_words, slice_text_batches


def shingle_sets(
    documents: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and ``fingerprint``, and sorted 64-bit ``shingles``.

    Words are delimited by ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width``
    words produces a single shingle, and a text without words produces none. ``shingles`` contains only hashes in
    the lowest ``sample_fraction`` of the hash range; size and fingerprint always describe the full set.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64) - 2**63 - 1

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            full_sets = _build_shingle_sets(batch["text"], width)
            sampled_sets = [
                shingles[: shingles.searchsorted(max_hash, "right")]
                for shingles in full_sets
            ]
            list_offsets = offsets([len(shingles) for shingles in sampled_sets]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(map(len, full_sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, full_sets), pa.binary()
                    ),
                    "shingles": pa.ListArray.from_arrays(
                        list_offsets, np.concatenate(sampled_sets)
                    ),
                }
            )

    texts_df = documents.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        shingle_batches,
        "doc_id long, size long, fingerprint binary, shingles array<long>",
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_counts = np.bincount(words.row, minlength=len(texts))
    # Zero-pad after each text's words so that a short text still forms one full-width shingle.
    padded = np.zeros(len(words.row) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.row)) + words.row * width] = pd.util.hash_array(
        vocabulary, categorize=False
    )[words.entry]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    starts = offsets(word_counts + width)[:-1]
    ends = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_hashes = (
        np.sort(hashes[start:end].view(np.int64))
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in sorted_hashes
    ]
