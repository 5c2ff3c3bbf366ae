"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    bitwise_not,
    call_function,
    encode,
    greatest,
    least,
    levenshtein,
    lit,
    position,
    reverse,
    sequence,
    shiftright,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
)

from chatdigest.functions.literals import let, literal
from chatdigest.llm.columns import indices

# The band of 2 * edits + 1 diagonals and the carry of one addition must fit a signed 64-bit word.
MAX_EDITS = 30

# Spark's levenshtein takes quadratic time, so try a chunked comparison first for strings longer than this.
_LONG_STRING_THRESHOLD = 768
_CHUNK_LENGTH = 96
_ANCHOR_LENGTH = 12


def within_edit_distance(first: Column, second: Column, edits: int) -> Column:
    """Return whether two strings differ by at most ``edits`` inserted, deleted or substituted code points."""
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"The number of edits must be from 0 to {MAX_EDITS}")
    trimmed = _strip_common_affixes(first, second)

    def compare(pair: Column) -> Column:
        longer_first = when(F.length(pair[0]) >= F.length(pair[1]), pair).otherwise(
            reverse(pair)
        )
        encoded = transform(longer_first, lambda text: encode(text, "UTF-32"))
        return let(
            encoded,
            lambda texts: _banded_edit_distance(texts[0], texts[1], edits) <= edits,
        )

    return when(
        F.abs(F.length(first) - F.length(second)) <= edits, let(trimmed, compare)
    ).otherwise(False)


def within_varying_edits(
    first: Column, second: Column, edits: Column, direct: int = 256
) -> Column:
    """Like :func:`within_edit_distance`, but with a per-row threshold that may exceed ``MAX_EDITS``.

    Uses Spark's banded ``levenshtein``. Strings of up to ``direct`` code points are passed straight to it,
    without trying any fast path. ``direct`` doesn't affect the result.
    """

    def within_levenshtein(left: Column, right: Column) -> Column:
        return call_function("levenshtein", left, right, edits) >= 0

    def compare(pair: Column) -> Column:
        fast_match = when(
            F.length(pair[0]) > _LONG_STRING_THRESHOLD,
            _within_chunked_distance(pair[0], pair[1], edits),
        )
        return when(fast_match, True).otherwise(within_levenshtein(pair[0], pair[1]))

    trimmed_match = let(_strip_common_affixes(first, second), compare)
    return when(F.length(first) <= direct, within_levenshtein(first, second)).otherwise(
        trimmed_match
    )


def common_prefix_length(first: Column, second: Column) -> Column:
    """Return the length of two strings' common prefix in code points, using binary search."""
    steps = literal([1 << power for power in range(30, -1, -1)], "array<int>")

    def binary_search(max_length: Column) -> Column:
        def extend_prefix(length: Column, step: Column) -> Column:
            prefixes_match = F.left(first, length + step) == F.left(
                second, length + step
            )
            return when(
                (step <= max_length - length) & prefixes_match, length + step
            ).otherwise(length)

        return aggregate(steps, lit(0), extend_prefix)

    return let(least(F.length(first), F.length(second)), binary_search)


def _within_chunked_distance(first: Column, second: Column, edits: Column) -> Column:
    """Return whether the per-chunk edit distances of two strings sum to at most ``edits``.

    The sum is an upper bound on the true distance, so a false result is inconclusive. The first string is
    split into fixed-size chunks, and the second where the start of the next chunk (the anchor) is found.
    """

    def make_state(offset: Column, distance: Column) -> Column:
        return struct(offset.alias("taken"), distance.alias("distance"))

    def sum_distances(sizes: Column) -> Column:
        length, width = sizes[0], sizes[1]

        def process_chunk(acc: Column, start: Column) -> Column:
            def compare(pair: Column) -> Column:
                chunk = F.left(pair[0], width)
                anchor = substr(pair[0], width + 1)
                lookahead = pair[1]
                anchor_pos = position(anchor, lookahead, shiftright(width, 1))
                keep_alignment = (
                    substr(lookahead, width + 1, lit(_ANCHOR_LENGTH)) == anchor
                ) | (anchor_pos == 0)
                aligned = F.left(
                    lookahead, when(keep_alignment, width).otherwise(anchor_pos - 1)
                )

                def add_cost(other_chunk: Column) -> Column:
                    cost = when(chunk == other_chunk, 0).otherwise(
                        levenshtein(chunk, other_chunk)
                    )
                    return make_state(
                        acc["taken"] + F.length(other_chunk), acc["distance"] + cost
                    )

                return let(
                    when(start + width < length, aligned).otherwise(
                        substr(second, acc["taken"] + 1)
                    ),
                    add_cost,
                )

            slices = array(
                substr(first, start + 1, width + _ANCHOR_LENGTH),
                substr(second, acc["taken"] + 1, width * 3),
            )
            return when(acc["distance"] > edits, acc).otherwise(let(slices, compare))

        return aggregate(
            sequence(lit(0), length - 1, width),
            make_state(lit(0), lit(0)),
            process_chunk,
        )["distance"]

    chunk_length = greatest(sqrt(F.length(first)).cast("int"), lit(_CHUNK_LENGTH))
    return let(array(F.length(first), chunk_length), sum_distances) <= edits


def _strip_common_affixes(first: Column, second: Column) -> Column:
    # Edit distance is unchanged by removing a common prefix or suffix, or by reversing both strings.
    return _strip_common_prefix(
        transform(_strip_common_prefix(array(first, second)), reverse)
    )


def _strip_common_prefix(strings: Column) -> Column:
    def trim(pair: Column) -> Column:
        prefix_length = common_prefix_length(pair[0], pair[1])
        return let(
            prefix_length,
            lambda length: transform(pair, lambda text: substr(text, length + 1)),
        )

    return let(strings, trim)


def _banded_edit_distance(longer: Column, shorter: Column, edits: int) -> Column:
    """Return the edit distance of two UTF-32 strings if it is at most ``edits``, otherwise a value above ``edits``.

    For column j of the distance matrix, bit k of a word represents row j - edits + k, so the band slides
    down one row per column. The ``rises`` and ``falls`` state fields hold the next column's positive and negative
    vertical deltas (VP and VN). The distance never decreases along the diagonal that ends in the last cell, so it
    is tracked there, and the remaining columns are skipped once it exceeds ``edits``.
    """
    band_mask = (1 << 2 * edits + 1) - 1
    length_diff = ((F.length(longer) - F.length(shorter)) / 4).cast("int")

    def char_at(text: Column, index: Column) -> Column:
        return when(index >= 0, substring(text, index * 4 + 1, lit(4)))

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        fields = {"rises": vp, "falls": vn, "distance": distance}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return bitwise_not(left.bitwiseOR(right)).bitwiseAND(band_mask)

    def process_column(acc: Column, column: Column) -> Column:
        vp, vn = acc["rises"], acc["falls"]

        def build_match_mask(char: Column) -> Column:
            matches = (
                char_at(longer, column + (bit - edits)) == char
                for bit in range(2 * edits + 1)
            )
            return sum(
                when(is_match, 1 << bit).otherwise(0).cast("long")
                for bit, is_match in enumerate(matches)
            )

        def find_zero_diagonals(matches: Column) -> Column:
            carried = (matches.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carried.bitwiseOR(matches).bitwiseOR(vn).bitwiseAND(band_mask)

        def advance(zero_diagonals: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(zero_diagonals, vp))
            hn = vp.bitwiseAND(zero_diagonals)
            shifted = shiftright(zero_diagonals, 1)
            distance = (
                acc["distance"] + 1 - bit_get(zero_diagonals, length_diff + edits)
            )
            return make_state(
                hn.bitwiseOR(bitwise_nor(shifted, hp)), shifted.bitwiseAND(hp), distance
            )

        match_mask = let(char_at(shorter, column), build_match_mask)
        return when(acc["distance"] > edits, acc).otherwise(
            let(let(match_mask, find_zero_diagonals), advance)
        )

    above_first_row = (1 << edits) - 1
    initial_state = make_state(
        lit(band_mask - above_first_row), lit(above_first_row), length_diff
    )
    return aggregate(
        indices((F.length(shorter) / 4).cast("int")), initial_state, process_column
    )["distance"]
