"""Edit distance lower bound from a banded bit-parallel longest common subsequence (LCS; Crochemore et al., 2001).

Each character of the longer string outside the LCS costs one edit. Unlike a character-count bound, this is
order-sensitive, so it can distinguish lines that nearly match. Unlike the full edit distance matrix, it only processes
the regions that differ. Each string is preprocessed once, regardless of how many others it is compared with.
"""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from chatdigest.functions.literals import let, literal

# Characters are bucketed by code point modulo this value. Collisions can only lower the bound.
_CHARACTER_BUCKETS = 16

# The sum of two words and a carry must fit in a signed 64-bit integer.
_WORD_BITS = 62
_WORD_MASK = (1 << _WORD_BITS) - 1

# A window covers the band of edits + 1 diagonals for one chunk of columns, using the smallest word count that fits.
_WINDOW_WORDS = (1, 2, 4)
_CHUNK_LENGTH = 16

MAX_BOUND_EDITS = _WINDOW_WORDS[-1] * _WORD_BITS - _CHUNK_LENGTH


def as_masks(text: Column) -> Column:
    """Build a position bitmask per character bucket for each ``_WORD_BITS``-character block of a non-empty string."""

    def build_block_masks(reversed_buckets: Column) -> Column:
        def build_mask(bucket: Column) -> Column:
            zero = lit(0).cast("long")
            return aggregate(
                reversed_buckets,
                zero,
                lambda acc, x: shiftleft(acc, 1) + (x == bucket).cast("long"),
            )

        return transform(
            literal(list(range(_CHARACTER_BUCKETS)), "array<byte>"), build_mask
        )

    return transform(
        transform(
            _cut(text, _WORD_BITS), lambda block: reverse(_bucket_characters(block))
        ),
        build_block_masks,
    )


def as_pieces(text: Column) -> Column:
    """Split a non-empty string into chunks, each with its ``start``, ``text`` and character buckets (``kinds``)."""

    def build_chunk_struct(chunk: Column, index: Column) -> Column:
        return struct(
            (index * _CHUNK_LENGTH).alias("start"),
            chunk.alias("text"),
            _bucket_characters(chunk).alias("kinds"),
        )

    return transform(_cut(text, _CHUNK_LENGTH), build_chunk_struct)


def may_be_within_edit_distance(
    text: Column, length: Column, masks: Column, chunks: Column, max_edits: Column
) -> Column:
    """Return false only if the edit distance between ``text`` and the string in ``chunks`` exceeds ``max_edits``.

    ``length`` and ``masks`` describe ``text``. Returns true if ``masks`` or ``chunks`` is null, and checks only the
    length difference if ``max_edits`` exceeds ``MAX_BOUND_EDITS``.
    """
    last_chunk = element_at(chunks, -1)
    length_diff = length - last_chunk["start"] - size(last_chunk["kinds"])
    band = array(
        -shiftright(max_edits - length_diff, 1),
        length_diff,
        max_edits - greatest(length_diff, lit(0)),
    )

    def check_bound(n_words: int) -> Column:
        return let(
            band,
            lambda params: _passes_lcs_bound(
                text, masks, chunks, params[0], params[1], params[2], n_words
            ),
        )

    is_candidate = when(masks.isNull() | chunks.isNull(), True).when(
        F.abs(length_diff) > max_edits, False
    )
    for n_words in _WINDOW_WORDS:
        is_candidate = is_candidate.when(
            max_edits <= n_words * _WORD_BITS - _CHUNK_LENGTH, check_bound(n_words)
        )
    return is_candidate.otherwise(True)


def _cut(text: Column, width: int) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{width}}}"), 0)


def _bucket_characters(text: Column) -> Column:
    return transform(
        split(text, ""),
        lambda character: (F.ascii(character) % _CHARACTER_BUCKETS).cast("byte"),
    )


def _passes_lcs_bound(
    text: Column,
    masks: Column,
    chunks: Column,
    min_diagonal: Column,
    final_diagonal: Column,
    max_unmatched: Column,
    n_words: int,
) -> Column:
    """Check whether a common subsequence could omit at most ``max_unmatched`` characters of the chunks.

    Each chunk is matched within a window of the text's LCS matrix rows, starting at ``min_diagonal``. A row's bit is
    set while that row doesn't extend the subsequence. A chunk that is a substring of the text is skipped as if it
    matched on every diagonal, which can only lower the bound. Matches in rows beyond ``final_diagonal``
    are not counted.
    """
    zero_masks = literal([0] * _CHARACTER_BUCKETS, "array<long>")

    # Use a scalar when one word is enough, to avoid an array in the innermost loop.
    def pack(window: list[Column]) -> Column:
        return array(*window) if n_words > 1 else window[0]

    def unpack(window: Column) -> list[Column]:
        return [window[i] for i in range(n_words)] if n_words > 1 else [window]

    def build_state(window: list[Column], unmatched: Column) -> Column:
        return struct(pack(window).alias("window"), unmatched.alias("unmatched"))

    def get_window_masks(start_row: Column) -> Column:
        def align_masks(shift: Column) -> Column:
            first_block = ((start_row - shift) / _WORD_BITS).cast("int")
            blocks = (
                coalesce(get(masks, first_block + i), zero_masks)
                for i in range(n_words + 1)
            )
            return concat(
                *(
                    zip_with(*pair, lambda low, high: _funnel_shift(low, high, shift))
                    for pair in pairwise(blocks)
                )
            )

        return let(pmod(start_row, lit(_WORD_BITS)), align_masks)

    def advance_column(mask_table: Column, window: Column, bucket: Column) -> Column:
        next_window, total = [], None
        for i, bits in enumerate(unpack(window)):
            matches = bits.bitwiseAND(
                mask_table[bucket + i * _CHARACTER_BUCKETS if i else bucket]
            )
            total = (
                bits + matches + shiftright(total, _WORD_BITS) if i else bits + matches
            )
            next_window.append(
                total.bitwiseOR(bits.bitwiseXOR(matches)).bitwiseAND(_WORD_MASK)
            )
        return pack(next_window)

    def process_chunk(state: Column, chunk: Column) -> Column:
        def scan_columns(mask_table: Column) -> Column:
            return aggregate(
                chunk["kinds"],
                state["window"],
                lambda acc, x: advance_column(mask_table, acc, x),
                slide_window,
            )

        def slide_window(window: Column) -> Column:
            popcount_before, popcount_after = (
                sum(map(bit_count, unpack(w))) for w in (state["window"], window)
            )
            word_pairs = pairwise([*unpack(window), lit(_WORD_MASK)])
            shifted = [
                _funnel_shift(*pair, lit(_CHUNK_LENGTH)).bitwiseAND(_WORD_MASK)
                for pair in word_pairs
            ]
            return build_state(
                shifted,
                state["unmatched"]
                + size(chunk["kinds"])
                - (popcount_before - popcount_after),
            )

        should_skip = (state["unmatched"] > max_unmatched) | text.contains(
            chunk["text"]
        )
        return when(should_skip, state).otherwise(
            let(get_window_masks(chunk["start"] + min_diagonal), scan_columns)
        )

    def is_within_limit(final_state: Column) -> Column:
        unmatched = final_state["unmatched"]
        for i, bits in enumerate(unpack(final_state["window"])):
            n_valid_bits = least(
                greatest(final_diagonal - min_diagonal - i * _WORD_BITS, lit(0)),
                lit(_WORD_BITS),
            )
            unmatched += bit_count(
                call_function("shiftright", bits.bitwiseXOR(_WORD_MASK), n_valid_bits)
            )
        return unmatched <= max_unmatched

    return aggregate(
        chunks,
        build_state([lit(_WORD_MASK)] * n_words, lit(0)),
        process_chunk,
        is_within_limit,
    )


def _funnel_shift(low: Column, high: Column, shift: Column) -> Column:
    """Return the bits of two adjacent words, starting at bit offset ``shift``."""
    return call_function("shiftright", low, shift).bitwiseOR(
        call_function("shiftleft", high, _WORD_BITS - shift)
    )
