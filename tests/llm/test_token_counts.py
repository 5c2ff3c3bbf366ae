"""Tests for token counts against the SentencePiece library, using synthetic texts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chatdigest.llm import queries
from chatdigest.llm.batches import get_tokenizer_path
from chatdigest.llm.token_counts import MAX_VECTORIZED_LENGTH, MergeTable, count_tokens
from tests.support import read_rows, sorted_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "<s>",
    "<0x41>",
    "the",
    "a",
    "=",
    "-",
    "é",
    "語",
    "😀",
    "\0",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def merges(path):
    return MergeTable.load(path)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_counts_match_sentencepiece_for_any_batch(merges, library, texts):
    assert merges.count(pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


@pytest.mark.parametrize("alphabet", [" ", "a", "ab", "=-", "ethinrs"])
def test_counts_match_sentencepiece_below_and_above_vectorization_limit(
    merges, library, alphabet
):
    lengths = [*range(MAX_VECTORIZED_LENGTH - 3, MAX_VECTORIZED_LENGTH + 3), 50_000]
    texts = [
        "".join(random.Random(length).choices(alphabet, k=length)) for length in lengths
    ]
    assert merges.count(pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


def test_handles_edge_case_rows_and_empty_input(odd, path, library):
    texts = [(key, text or "") for key, text in sorted_rows(odd, "doc_id", "text")]
    expected = [
        (key, len(text.encode()), len(library.encode(text))) for key, text in texts
    ]
    assert sorted_rows(count_tokens(odd, path)) == expected
    assert count_tokens(odd.limit(0), path).isEmpty()


def test_sample_counts_match_sentencepiece(spark, sample_dir, library):
    counts = sorted(
        (row["doc_id"], len(library.encode(row["text"])))
        for row in read_rows(sample_dir, "documents")
    )
    result = sorted_rows(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert result == [(key, count, count > 4096) for key, count in counts]
