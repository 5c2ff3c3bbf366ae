"""Tests for tokenization, the least-squares planner and sequence packing, using synthetic texts."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from tokenizers import Tokenizer

from chatdigest.llm import queries
from chatdigest.llm.batches import get_tokenizer_path
from chatdigest.llm.packing import assemble_sequences, pack_documents, pack_pieces
from chatdigest.llm.packing_plan import (
    Planner,
    non_negative_least_squares,
    plan_windows,
)
from chatdigest.llm.token_ids import tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sorted_rows


def decode_token_ids(blob):
    return np.frombuffer(blob, "<u4").tolist()


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 40)) * (rng.random((12, 40)) < 0.4)
    target = rng.normal(1, 2, 12)
    solution = non_negative_least_squares(matrix, target)
    gradient = matrix.T @ (target - matrix @ solution)
    assert solution.min() >= 0 and gradient.max() < 1e-5
    assert np.abs(gradient[solution > 0]).max() < 1e-5


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 9) | st.integers(1, 10**11)))
def test_plan_assigns_each_piece_once_within_window_capacity(histogram):
    assigned_counts = Counter()
    for pattern, repeats in plan_windows(histogram, 32, 6):
        assert (
            repeats > 0 and sum(size * count for size, count in pattern.items()) <= 32
        )
        assigned_counts.update(
            {size: count * repeats for size, count in pattern.items()}
        )
    assert assigned_counts == histogram


def test_plan_finds_perfect_packing_missed_by_first_fit_decreasing():
    assert plan_windows({4: 10**9, 3: 2 * 10**9}, 10, 3) == [({3: 2, 4: 1}, 10**9)]


@pytest.mark.parametrize(
    "lengths, cuts",
    [
        ({2100: 10**9}, {2100: [2048, 52]}),
        ({2100: 10**9, 1984: 10**9}, {}),
        ({2100: 10**9, 3000: 5}, {2100: [2048, 52]}),
        ({2100: 2}, {}),
        ({}, {}),
    ],
)
def test_splits_only_lengths_that_cause_excess_padding(lengths, cuts):
    planner = Planner(4096)
    assert planner.cuts(lengths, planner.plan(lengths), 0.02) == cuts


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**11), max_size=6
    )
)
def test_splitting_keeps_padding_within_limit_for_any_histogram(histogram):
    planner, split_histogram = Planner(64), Counter()
    cuts = planner.cuts(histogram, planner.plan(histogram), 0.02)
    assert all(
        sum(part_lengths) == length and min(part_lengths) > 0
        for length, part_lengths in cuts.items()
    )
    for length, count in histogram.items():
        for part_length in cuts.get(length, [length]):
            split_histogram[part_length] += count
    capacity = 64 * sum(repeats for _, repeats in planner.plan(split_histogram))
    assert (
        capacity - sum(length * count for length, count in histogram.items())
        < 0.02 * capacity + 64
    )


def test_splits_documents_just_over_half_a_window_without_losing_tokens(spark):
    texts = ["one two three " * 700] * 60 + EDGE_CASE_TEXTS
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    manifest = sorted_rows(queries.packing_manifest(documents(spark, texts)))

    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in manifest:
        assert (start, doc_tokens) == (tokens_per_doc[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        tokens_per_doc[doc_id] += length
    for sequence_id, offset, length in sorted(
        (row[5], row[6], row[2]) for row in manifest
    ):
        assert offset == tokens_per_sequence[sequence_id]
        tokens_per_sequence[sequence_id] += length
    assert list(tokens_per_doc.values()) == list(map(len, token_ids))
    assert max(
        tokens_per_sequence.values()
    ) <= 4096 and tokens_per_sequence.total() > 0.98 * 4096 * (
        len(tokens_per_sequence) - 1
    )


def test_splitting_preserves_rows_with_duplicate_or_null_doc_ids(spark):
    texts = ["one " * 35] * 40 + ["two three"]
    doc_ids = [*range(37), 5, None, None, 5]
    packed = pack_documents(
        documents(spark, texts, doc_id=doc_ids),
        get_tokenizer_path(queries.PACKING_TOKENIZER),
        64,
        2,
    )
    assert (
        sorted_rows(packed.filter("doc_id IS NULL"), "start", "length") == [(0, 36)] * 2
    )
    assert sorted_rows(packed.filter("doc_id = 5"), "start", "length") == [
        (0, 3),
        (0, 32),
        (0, 32),
        (32, 4),
        (32, 4),
    ]
    assert (
        sum(len(decode_token_ids(ids)) for (ids,) in sorted_rows(packed, "ids"))
        == 40 * 36 + 3
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, as_if_large, name):
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randrange(90)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += ["It's <|endoftext|>\x1c A\u2003b \u0301"]
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, texts), get_tokenizer_path(name), 100, 2),
        100,
        resolution=50,
    )
    sequences = {
        key: (decode_token_ids(ids), size)
        for key, ids, size, _ in sorted_rows(assemble_sequences(packed, 100, pad_id=7))
    }
    assert list(sequences) == list(range(len(sequences)))
    assert all(
        ids[size:] == ([] if size.bit_count() == 1 else [7] * (100 - size))
        for ids, size in sequences.values()
    )

    restored = defaultdict(list)
    for doc_id, start, length, sequence_id, offset in sorted_rows(
        packed.drop("doc_tokens", "ids")
    ):
        assert start == len(restored[doc_id])
        restored[doc_id] += sequences[sequence_id][0][offset : offset + length]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert list(restored.values()) == [[*encoding.ids, 2] for encoding in encodings]
    assert sum(size for _, size in sequences.values()) == sum(
        map(len, restored.values())
    )


def test_handles_edge_case_rows_and_empty_input(odd):
    manifest = queries.packing_manifest(odd)
    assert (
        sorted_rows(manifest.filter("doc_id < 3"), "length", "doc_tokens")
        == [(1, 1)] * 3
    )
    assert (
        len(
            set(
                sorted_rows(
                    manifest.filter("doc_id = 90 OR doc_id IS NULL"),
                    "sequence_id",
                    "offset",
                )
            )
        )
        == 3
    )
    assert queries.packing_manifest(odd.limit(0)).isEmpty()
    pieces = odd.withColumns(
        {"start": lit(0), "length": lit(4), "offset": lit("replaced")}
    )
    assert (
        sorted_rows(pack_pieces(pieces, 8), "size", "offset")
        == [("mine", 0)] * 5 + [("mine", 4)] * 5
    )
    with pytest.raises(ValueError, match="no length from 1 to 3"):
        pack_pieces(pieces, 3)


def test_packs_short_pieces_with_skewed_lengths_efficiently(spark):
    length = when(col("id") % 3 == 0, 1).otherwise(pmod(F.hash("id"), lit(150)) + 1)
    pieces = spark.range(60_000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), length.alias("length")
    )
    sizes = [
        size
        for _, size in sorted_rows(
            pack_pieces(pieces, 4096).groupBy("sequence_id").sum("length")
        )
    ]
    assert max(sizes) <= 4096 and sum(sizes) > 0.99 * 4096 * len(sizes)


def test_packs_sample_with_little_padding(spark, sample_dir):
    pieces = queries.sequence_packing(spark, sample_dir)
    sizes = [
        size for _, size in sorted_rows(pieces.groupBy("sequence_id").sum("length"))
    ]
    assert max(sizes) <= queries.WINDOW
    assert sum(sizes) > 0.98 * queries.WINDOW * len(sizes)
