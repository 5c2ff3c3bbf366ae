"""Near-duplicate detection for long lines, where the edit distance threshold is a percentage of the length.

This is the partition-based similarity join of :mod:`chatdigest.llm.lines` with geometrically growing length classes.
Each class uses one more segment than the edit threshold of its longest line. A line is indexed in its own class and
probes both that class and any longer class that could contain a match.

That yields about one probe per code point, so probes are checked against a Bloom filter of the segments before the
shuffle. Most segments have no match, so they are in turn checked against a filter of the remaining probes before the
join. Each segment range (``stretch``) of a class has its own filters, and its text is sent to the task that holds them,
so no filter goes through the driver. Classes are searched in passes of bounded size, each reading only its own lengths.

Near duplicates share many segments, so blocks (lines sharing a key) with the same first line are merged. A line is
first compared with the earliest few lines of its blocks, which fully covers small blocks and resolves most near
duplicates. The rest of a block is searched tile by tile, using a semi-join that materializes no pairs and stops at the
first match. No step introduces false negatives, so a line that narrowly misses the members of a block is still compared
with each of them. In large blocks the bound from :mod:`chatdigest.llm.subsequence` is checked first, as it is cheaper
than computing the edit distance matrix.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from chatdigest.functions.literals import let, literal
from chatdigest.llm.edit_distance import within_varying_edits
from chatdigest.llm.subsequence import (
    MAX_BOUND_EDITS,
    as_masks,
    as_pieces,
    may_be_within_edit_distance,
)
from chatdigest.operators.joins import (
    MAX_BROADCAST_KEYS,
    SALT,
    having_keys,
    lacking_keys,
    salt_join_inputs,
    salted_lookup,
)
from chatdigest.operators.rows import top_per_group
from chatdigest.sources.scratch import materialize, stored

# Lengths are split into 2 ** _CLASS_BITS classes each time they double.
_CLASS_BITS = 3

# The Bloom filters of a pass total at most 32 MB, with a false positive rate of about 1 in 250.
_FILTER_WORDS = 4_000_000
_SEGMENTS_PER_WORD = 4
_BITS_PER_KEY = 6

# A filter is assembled from runs of 2 ** _RUN_BITS words, with one aggregate expression per word.
_RUN_BITS = 3

# Few probes pass the segment filter, so the probe filter is smaller by a factor of 2 ** _FOLD_BITS.
_FOLD_BITS = 2

# A pass reads a bounded part of every file, so the task count depends on the number of cores rather than files.
_TASKS_PER_CORE = 4

# This many of a block's earliest lines are compared first. Only blocks with more lines need the tiled search.
_LEADERS = 4

# Comparing texts costs far more than comparing character counts, so text tiles are smaller by this factor.
_TEXT_COST = 8

# Growth factor for the number of tiles in each round of the tiled search. Matched lines skip later rounds.
_STEP_GROWTH = 8

# Bytes per code point in the fixed-width encoding used to extract substrings.
_BYTES_PER_CODE_POINT = 2

# From this length on, bands are so wide that a repetitive line probes the same key many times.
_WIDE_BANDS = 2048

# Character counts give a lower bound on the edit distance; frequent characters give the tightest one.
_COUNTED_CHARACTERS = " etnaoirhsludcgmbwf.y,q"
_COUNT_BITS = 21
_COUNTS_PER_WORD = 3
_FINE_WORDS = [
    f"fine_{word}" for word in range((len(_COUNTED_CHARACTERS) + 1) // _COUNTS_PER_WORD)
]

# Count differences wrap around for very long lines, so the first counts are also stored at a coarser granularity.
_COARSE_WORDS = ["coarse_0", "coarse_1"]
_COARSE_COUNTS = len(_COARSE_WORDS) * _COUNTS_PER_WORD
_COARSE_UNIT = 32

# The remaining lines of a block rarely match, which the plain distance matrix detects quickly up to this length.
_BLOCK_DIRECT_COMPARE_LIMIT = 2048

# Minimum line length and block size at which preprocessing for the subsequence bound pays off.
_BOUND_CHECK_THRESHOLD = 256
_LARGE_BLOCK_SIZE = 128


class _LengthClassSearch(NamedTuple):
    """A length class (``least`` to ``most``), or one of ``parts`` slices of its bands, and its filter size in words."""

    least: int
    most: int
    edits: int
    part: int
    parts: int
    words: int


class _SegmentRange(NamedTuple):
    """Segments ``outer`` to ``inner`` on one ``side`` of a length class, and their filter size in ``words``.

    Segments are numbered from the closer end of the line (``side``) and can shift by at most their number. Where
    adjacent segments would probe the same substrings, ``size`` of them share a band, keeping the probe count linear in
    the length. If a band is too large for one task, its lines are salted into ``shares`` buckets.
    """

    least: int
    most: int
    edits: int
    width: int
    size: int
    side: int
    outer: int
    inner: int
    words: int
    shares: int


@stored
def long_repeats(lines: DataFrame, percent: int, shortest: int, tile: int) -> DataFrame:
    """Return the ``place`` of each distinct ``line`` that is a near duplicate of an earlier one.

    The edit distance may be at most ``percent`` of the longer line's ``length``, and only pairs where that length is at
    least ``shortest`` are considered. ``lines`` is read many times, so it must be materialized, with a unique ``id``
    per line, and should ideally be sorted by length.
    """
    class_counts = (
        lines.groupBy(_length_class_lower_bound(col("length"))).count().collect()
    )
    tasks = _TASKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    passes = (
        list(_plan_segment_ranges(searches, tasks))
        for searches in _plan_passes(class_counts, percent, shortest)
    )
    pass_results = [
        _candidate_entries(lines, stretches, tasks) for stretches in passes if stretches
    ]
    if (
        not pass_results
        or (candidates := reduce(DataFrame.union, pass_results)).isEmpty()
    ):
        return lines.select("place").limit(0)

    profiles = materialize(_build_line_profiles(_filter_by_ids(lines, candidates)))
    entries = materialize(candidates.join(profiles, "id"))
    flags = (col(name).alias(f"other_{name}") for name in ("indexed", "visiting"))
    others = entries.filter("indexed OR visiting").select(
        "key", *flags, col("own").alias("other")
    )

    # Within a class, the earlier line's segments are enough to find a pair; across classes, only the longer is indexed.
    is_candidate = expr(
        "other_indexed OR indexed AND other_visiting"
    ) & _is_candidate_pair(percent, shortest)

    earliest = materialize(
        top_per_group(others, ["key"], ["other.place"], _LEADERS + 1)
    )
    leaders = earliest.filter(col("rank") <= _LEADERS)
    duplicates = _verify_pairs(
        entries.join(leaders, "key").filter(is_candidate), lines, percent
    )

    overflow_keys = earliest.filter(col("rank") > _LEADERS).select("key")
    seekers = lacking_keys(having_keys(entries, overflow_keys), duplicates.select("id"))
    others = having_keys(others, overflow_keys)
    others = others.select("*", "other.id").join(
        leaders.select("key", "other.id"), ["key", "id"], "left_anti"
    )
    others = materialize(others.drop("id"))
    seekers = _filter_matching_entries(seekers, others, "other", is_candidate, tile)
    if not seekers.isEmpty():
        others = _filter_matching_entries(others, seekers, "own", is_candidate, tile)
        duplicates = duplicates.union(
            _searched(
                seekers, others, lines, percent, shortest, math.ceil(tile / _TEXT_COST)
            )
        )
    return duplicates.select("place")


def _filter_by_ids(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep lines whose ``id`` is in ``wanted``. Ids are dense, so a bitmap can broadcast far more than a list."""
    word = shiftright("id", 6)
    bit_index = col("id").bitwiseAND(63).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = wanted.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    if bitmap.count() <= MAX_BROADCAST_KEYS:
        bitmap = broadcast(bitmap)
    return lines.join(
        bitmap, [word == col("word"), bit_get("bits", bit_index) == 1], "left_semi"
    )


def _int_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long")).cast(
        "int"
    )


def _length_class_lower_bound(length: Column) -> Column:
    dropped_bits = greatest(F.length(F.bin(length)) - (_CLASS_BITS + 1), lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", length, dropped_bits), dropped_bits
    )


def _plan_passes(
    class_counts: Sequence[tuple[int, int]], percent: int, shortest: int
) -> Iterator[list[_LengthClassSearch]]:
    """Group consecutive length classes, given as (minimum length, line count), into passes within the filter budget."""
    searches, used_words = [], 0
    for min_length, n_lines in sorted(class_counts):
        max_length = (
            min_length + (1 << max(min_length.bit_length() - _CLASS_BITS - 1, 0)) - 1
        )
        edits = max_length * percent // 100
        required_words = math.ceil(n_lines * (edits + 1) / _SEGMENTS_PER_WORD)
        n_parts = min(math.ceil(required_words / _FILTER_WORDS), edits + 1)
        words = min(math.ceil(required_words / n_parts), _FILTER_WORDS)
        for part in range(n_parts if max_length >= shortest else 0):
            if used_words + words > _FILTER_WORDS:
                yield searches
                searches, used_words = [], 0
            searches.append(
                _LengthClassSearch(min_length, max_length, edits, part, n_parts, words)
            )
            used_words += words
    if searches:
        yield searches


def _plan_segment_ranges(
    searches: list[_LengthClassSearch], tasks: int
) -> Iterator[_SegmentRange]:
    """Group the adjacent bands of a pass into ranges of roughly one task's worth of segments each."""
    task_words = math.ceil(sum(search.words for search in searches) / tasks)
    for min_length, max_length, edits, part, n_parts, words in searches:
        width = min_length // (edits + 1)
        band_size = max(edits // width, 1)
        bands = [
            (side, first)
            for side in (0, 1)
            for first in range(0, (edits - side) // 2 + 1, band_size)
        ]
        bands = bands[len(bands) * part // n_parts : len(bands) * (part + 1) // n_parts]
        band_words = math.ceil(words / max(len(bands), 1))
        n_salts = max(band_words // task_words, 1)
        for side in (0, 1):
            for batch in batched(
                (first for band_side, first in bands if band_side == side),
                max(task_words // band_words, 1),
            ):
                inner = min(batch[-1] + band_size - 1, (edits - side) // 2)
                yield _SegmentRange(
                    min_length,
                    max_length,
                    edits,
                    width,
                    band_size,
                    side,
                    batch[0],
                    inner,
                    band_words * len(batch),
                    n_salts,
                )


def _encode_fixed_width(line: Column, length: Column) -> Column:
    """Encode a line with ``_BYTES_PER_CODE_POINT`` bytes per code point, allowing random access to substrings.

    Only the low surrogate of a UTF-16 surrogate pair is kept. The resulting collisions can only add candidates.
    """

    def drop_high_surrogates(encoded: Column) -> Column:
        stripped_hex = regexp_replace(F.hex(encoded), "(?:D[89AB]..)?(....)", "$1")
        return when(
            F.length(encoded) == length * _BYTES_PER_CODE_POINT, encoded
        ).otherwise(unhex(stripped_hex))

    return let(encode(line, "UTF-16BE"), drop_high_surrogates)


def _partition_keys(stretches: list[_SegmentRange]) -> list[str]:
    return (
        ["stretch", SALT]
        if any(segment_range.shares > 1 for segment_range in stretches)
        else ["stretch"]
    )


def _extract_range_text(
    lines: DataFrame, stretches: list[_SegmentRange], tasks: int, visitors: bool
) -> DataFrame:
    """Extract the fixed-width text (``wide``) each segment range covers in its class's lines, partitioned by range.

    If ``visitors`` is set, shorter lines that probe the class are included. ``origin`` is the offset of the line's
    outermost segment on that side, relative to the start of the excerpt.
    """
    length, width, inner = map(col, ["length", "width", "inner"])
    min_offset = col("outer") * (width - 1)
    max_offset = (inner + 1) * width + inner
    from_start = col("side") == 0
    excerpt_start = when(from_start, min_offset).otherwise(
        greatest(length - max_offset, lit(0))
    )
    fields = ", ".join(f"`{name}`: int" for name in _SegmentRange._fields)
    range_array = literal(
        [segment_range._asdict() for segment_range in stretches],
        f"array<struct<{fields}>>",
    )

    min_length = min(
        segment_range.least - segment_range.edits * visitors
        for segment_range in stretches
    )
    pass_lines = lines.filter(length.between(min_length, stretches[-1].most)).coalesce(
        tasks
    )
    encoded = pass_lines.select(
        "id", "length", _encode_fixed_width(col("line"), length).alias("wide")
    )
    line_ranges = encoded.select(
        "*", posexplode(range_array).alias("stretch", "fields")
    ).select("*", "fields.*")
    line_ranges = line_ranges.filter(
        length.between(col("least") - col("edits") * int(visitors), col("most"))
    )
    excerpt = F.substring(
        "wide",
        excerpt_start * _BYTES_PER_CODE_POINT + 1,
        (max_offset - min_offset) * _BYTES_PER_CODE_POINT,
    )
    excerpts = line_ranges.withColumns(
        {"wide": excerpt, SALT: pmod(F.hash("id"), "shares")}
    )

    partition_keys = _partition_keys(stretches)
    repartitioned = excerpts.select(
        *partition_keys, "id", "length", "wide"
    ).repartition(tasks, *partition_keys)
    with_range_fields = repartitioned.select(
        "*", inline(array(range_array[col("stretch")]))
    )
    return with_range_fields.withColumn(
        "origin", when(from_start, 0).otherwise(length - width) - excerpt_start
    )


@stored
def _candidate_entries(
    lines: DataFrame, stretches: list[_SegmentRange], tasks: int
) -> DataFrame:
    """Return each ``key`` a line ``id`` shares with another line in a pass, with ``indexed`` and ``visiting`` flags."""
    # Both sides of the join reuse this shuffle. Most keys occur once, so map-side aggregation would save nothing.
    entries = _prefiltered_entries(lines, stretches, tasks).repartition("key")

    is_shared = (F.min("id") < F.max("id")) & bool_or(expr("indexed AND NOT visiting"))
    merged_key = xxhash64(F.min("id"), when(F.count("*") <= _LEADERS, F.max("id")))
    blocks = (
        entries.groupBy("key").agg(when(is_shared, merged_key).alias("merged")).dropna()
    )
    grouped = entries.join(blocks.hint("shuffle_hash"), "key").groupBy(
        col("merged").alias("key"), "id"
    )
    return grouped.agg(
        bool_or("indexed").alias("indexed"), bool_or("visiting").alias("visiting")
    )


def _prefiltered_entries(
    lines: DataFrame, stretches: list[_SegmentRange], tasks: int
) -> DataFrame:
    """Return the segments and probes of a pass, using Bloom filters to drop nearly all that have no match."""
    first, last, width, offset, key = map(
        col, ["first", "last", "width", "offset", "key"]
    )
    partition_keys = _partition_keys(stretches)

    def hash_substrings(excerpts: DataFrame, offsets: Column) -> DataFrame:
        bands = excerpts.withColumn(
            "first", explode(sequence("outer", "inner", "size"))
        )
        band_columns = {
            "last": F.least(first + col("size") - 1, "inner"),
            "band": xxhash64("least", "side", first),
        }
        with_offsets = bands.withColumns(band_columns).withColumn(
            "offset", explode(offsets)
        )
        start = col("origin") + when(col("side") == 0, offset).otherwise(-offset)
        substring = F.substring(
            "wide", start * _BYTES_PER_CODE_POINT + 1, width * _BYTES_PER_CODE_POINT
        )
        word = shiftright(shiftrightunsigned(key, 32) * col("words"), 32)
        return with_offsets.withColumn("key", xxhash64("band", substring)).withColumn(
            "word", word.cast("int")
        )

    def with_filters(excerpts: DataFrame, filters: DataFrame) -> DataFrame:
        if SALT in partition_keys:
            n_salts = literal(
                [segment_range.shares for segment_range in stretches], "array<int>"
            )[col("stretch")]
            filters = filters.withColumn(SALT, explode(sequence(lit(0), n_salts - 1)))
        return excerpts.join(
            filters.repartition(tasks, *partition_keys).hint("shuffle_hash"),
            partition_keys,
        )

    # A line from a shorter class must make up its length deficit with edits beyond the segment, which limits the shift.
    length_deficit = col("least") - col("length")
    max_offset = last * width + F.least(last, col("edits") - last - length_deficit)
    segment_offsets = when(
        length_deficit <= 0, sequence(first * width, last * width, width)
    )
    excerpts = _extract_range_text(lines, stretches, tasks, visitors=True)

    # Unless a range is salted, one task holds all its segments and builds the filter without a shuffle.
    segments = hash_substrings(excerpts, segment_offsets).select(
        "stretch", "key", "word", "id", _word_run_index().alias("run")
    )
    if SALT in partition_keys:
        segments = segments.repartition("stretch", "run")
    segment_keys = segments.groupBy("stretch", "run", "word", "key").agg(
        (F.min("id") < F.max("id")).alias("shared")
    )

    # A line's probes include its own segments. These must also match a second mask, set for keys in multiple lines.
    key_mask = _bloom_mask(key)
    shared_mask = _bloom_mask(xxhash64(key))
    filters = _build_bloom_filters(
        segment_keys,
        when(col("shared"), key_mask.bitwiseOR(shared_mask)).otherwise(key_mask),
    )
    probes = hash_substrings(
        with_filters(excerpts, filters), sequence(first * (width - 1), max_offset)
    )
    is_indexed = (
        (length_deficit <= 0)
        & (offset % width == 0)
        & offset.between(first * width, last * width)
    )
    filtered_probes = _filter_without_pushdown(
        probes,
        _bloom_might_contain(key_mask)
        & (~is_indexed | _bloom_might_contain(shared_mask)),
    )
    hits = filtered_probes.select(
        "stretch",
        "word",
        "key",
        "id",
        is_indexed.alias("indexed"),
        (length_deficit > 0).alias("visiting"),
    )
    hits = materialize(hits.distinct() if stretches[-1].most >= _WIDE_BANDS else hits)

    folded_word = {"word": shiftright("word", _FOLD_BITS)}
    filters = _build_bloom_filters(
        hits.withColumns(folded_word).withColumn("run", _word_run_index()), key_mask
    )
    index_segments = hash_substrings(
        with_filters(
            _extract_range_text(lines, stretches, tasks, visitors=False), filters
        ),
        segment_offsets,
    )
    segment_hits = _filter_without_pushdown(
        index_segments.withColumns(folded_word), _bloom_might_contain(key_mask)
    ).select("key", "id", lit(True), lit(False))
    return hits.filter("NOT indexed").drop("stretch", "word").union(segment_hits)


def _filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown. With ``where``, Catalyst would rehash a substring for each use of its key."""
    return rows.withColumn("passed", explode(when(condition, array(lit(True))))).drop(
        "passed"
    )


def _bloom_mask(key: Column) -> Column:
    """Return the bit mask for a key within its Bloom filter word."""
    positions = (
        shiftright(key, 6 * i).bitwiseAND(63).cast("int") for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _bloom_might_contain(mark: Column) -> Column:
    return bitwise_not(get("marks", col("word"))).bitwiseAND(mark).eqNullSafe(0)


def _word_run_index() -> Column:
    return shiftright("word", _RUN_BITS)


def _build_bloom_filters(entries: DataFrame, mark: Column) -> DataFrame:
    """Build a Bloom filter (``marks``) per range by ORing each entry's mask into its ``word``, to the last ``run``."""
    words_per_run = 1 << _RUN_BITS
    with_masks = entries.withColumns(
        {"slot": col("word").bitwiseAND(words_per_run - 1), "mark": mark}
    )
    words = (
        expr(f"bit_or(if(slot = {slot}, mark, 0))") for slot in range(words_per_run)
    )
    runs = with_masks.groupBy("stretch", "run").agg(array(*words).alias("marks"))
    runs_by_range = runs.groupBy("stretch").agg(
        collect_list(struct("run", "marks")).alias("runs")
    )

    def to_dense_array(sorted_runs: Column) -> Column:
        def pad_missing_runs(current: Column, i: Column) -> Column:
            n_missing = current["run"] - coalesce(
                get(sorted_runs, i - 1)["run"] + 1, lit(0)
            )
            return concat(
                array_repeat(lit(0).cast("long"), n_missing * words_per_run),
                current["marks"],
            )

        return flatten(transform(sorted_runs, pad_missing_runs))

    return runs_by_range.select(
        "stretch", let(sort_array("runs"), to_dense_array).alias("marks")
    )


def _build_line_profiles(lines: DataFrame) -> DataFrame:
    """Build an ``own`` struct per ``id``: position, id, length, and counts of each counted character and of the rest.

    Counts use a cyclic code where each increment flips one bit, so Hamming distance is a lower bound on the difference.
    """
    counted = lines.withColumn("size", octet_length("line"))
    count_columns = [f"n_{n}" for n in range(len(_COUNTED_CHARACTERS))]
    # Count each character by removing it, most frequent first, so later steps scan a shorter string.
    for name, character in zip(count_columns, _COUNTED_CHARACTERS):
        counted = counted.withColumn("line", replace("line", lit(character)))
        counted = counted.withColumns(
            {name: expr("size - octet_length(line)"), "size": octet_length("line")}
        )
    fine_counts = [
        *map(col, count_columns),
        expr(" - ".join(["length", *count_columns])),
    ]
    coarse_counts = [
        _int_divide(count, _COARSE_UNIT) for count in fine_counts[:_COARSE_COUNTS]
    ]
    mask = (1 << _COUNT_BITS) - 1
    code_table = literal(
        [(mask << count >> _COUNT_BITS) & mask for count in range(2 * _COUNT_BITS)],
        "array<long>",
    )
    codes = [
        code_table[pmod(count, lit(2 * _COUNT_BITS))]
        for count in fine_counts + coarse_counts
    ]
    slots = range(_COUNTS_PER_WORD)
    words = {
        name: sum(
            shiftleft(codes[word * _COUNTS_PER_WORD + slot], slot * _COUNT_BITS)
            for slot in slots
        )
        for word, name in enumerate(_FINE_WORDS + _COARSE_WORDS)
    }
    return counted.withColumns(words).select(
        "id", struct("place", "id", "length", *words).alias("own")
    )


def _allowed_edits(percent: int) -> Column:
    return _int_divide(
        greatest("own.length", "other.length").cast("long") * percent, 100
    )


def _is_candidate_pair(percent: int, shortest: int) -> Column:
    """Check that the ``other`` line precedes ``own`` and the pair passes the length and character count filters."""
    own = col("own")
    other = col("other")
    edits = _allowed_edits(percent)
    length_diff = F.abs(own["length"] - other["length"])
    fine_diff, coarse_diff = (
        sum(bit_count(own[name].bitwiseXOR(other[name])) for name in words)
        for words in (_FINE_WORDS, _COARSE_WORDS)
    )
    # An edit changes at most two counts, or one count and the length, by one each.
    total_diff = length_diff + greatest(
        fine_diff, coarse_diff * _COARSE_UNIT - _COARSE_COUNTS * (_COARSE_UNIT - 1)
    )
    is_long_enough = greatest(own["length"], other["length"]) >= shortest
    return (
        is_long_enough
        & (length_diff <= edits)
        & (total_diff <= 2 * edits)
        & (other["place"] < own["place"])
    )


@stored
def _verify_pairs(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Return the ``id`` and ``place`` of each ``own`` line within the edit threshold of a paired ``other`` line."""
    id_pairs = pairs.select(
        "own.id",
        col("other.id").alias("other_id"),
        _allowed_edits(percent).alias("edits"),
    )
    candidates = materialize(id_pairs.distinct())
    texts = materialize(
        _filter_by_ids(
            lines, candidates.select(explode(array("id", "other_id")).alias("id"))
        )
    )
    other_texts = texts.select(
        col("id").alias("other_id"), col("line").alias("other_line")
    )
    others = salted_lookup(
        candidates, other_texts, ["other_id"], ["id"]
    ).withColumnRenamed("id", "seeker")
    is_match = within_varying_edits(col("line"), col("other_line"), col("edits"))
    return texts.join(
        others.hint("merge"), [col("id") == col("seeker"), is_match], "left_semi"
    ).select("id", "place")


def _filter_matching_in_tile(
    rows: DataFrame, candidates: DataFrame, condition: Column
) -> DataFrame:
    """Semi-join ``rows`` with ``candidates`` on ``key``, tile (salt) and the given condition."""
    same_tile = [
        col(f"rows.{name}") == col(f"partners.{name}") for name in ("key", SALT)
    ]
    return rows.alias("rows").join(
        candidates.alias("partners").hint("merge"), [*same_tile, condition], "left_semi"
    )


def _filter_matching_entries(
    rows: DataFrame, candidates: DataFrame, side: str, condition: Column, tile: int
) -> DataFrame:
    """Run a salted semi-join on ``key`` and the condition. ``side`` names the profile column of ``candidates``."""
    candidates, rows = salt_join_inputs(candidates, rows, ["key"], [f"{side}.id"], tile)
    return materialize(
        _filter_matching_in_tile(rows, candidates, condition).drop(SALT).distinct()
    )


@stored
def _searched(
    seekers: DataFrame,
    others: DataFrame,
    lines: DataFrame,
    percent: int,
    shortest: int,
    tile: int,
) -> DataFrame:
    """Return the ``id`` and ``place`` of each ``own`` line that nearly duplicates an earlier ``other`` in its block."""
    block_sizes = materialize(others.groupBy("key").count())
    tile_counts = block_sizes.select("key", ceil(col("count") / tile).alias("tiles"))
    large_blocks = block_sizes.filter(col("count") >= _LARGE_BLOCK_SIZE).select("key")

    def with_texts(
        entries: DataFrame, side: str, prepare: Callable[[Column], Column]
    ) -> DataFrame:
        line, length = col("line"), col("length")
        bound_applies = (length >= _BOUND_CHECK_THRESHOLD) & (
            length < (MAX_BOUND_EDITS + 1) * 100 / percent
        )
        in_large_block = (
            having_keys(entries, large_blocks)
            .select(f"{side}.id", lit(True).alias("crowded"))
            .distinct()
        )
        candidate_lines = _filter_by_ids(lines, entries.select(f"{side}.id")).join(
            in_large_block, "id", "left"
        )
        prepared = when(col("crowded") & bound_applies, prepare(line))
        texts = materialize(
            candidate_lines.select("id", line, prepared.alias("prepared"))
        )
        keys_by_line = entries.groupBy(side).agg(
            sort_array(collect_list("key")).alias("keys")
        )
        profile = struct(f"{side}.*", "keys", line, "prepared").alias(side)
        keyed = keys_by_line.join(texts, col(side)["id"] == col("id")).select(
            "id", profile, explode("keys").alias("key")
        )
        return materialize(salted_lookup(keyed, tile_counts, ["key"], ["id"]))

    seekers = with_texts(seekers, "own", as_masks)
    others = with_texts(others, "other", as_pieces)
    others = others.select("key", pmod(xxhash64("id"), "tiles").alias(SALT), "other")
    own = col("own")
    other = col("other")
    edits = _allowed_edits(percent)
    # Lines that share several blocks are compared only in the one with the smallest key.
    is_first_shared_block = ~exists(
        own["keys"],
        lambda key: (key < col("rows.key")) & array_contains(other["keys"], key),
    )
    passes_bound = may_be_within_edit_distance(
        own["line"], own["length"], own["prepared"], other["prepared"], edits
    )
    within_threshold = when(
        passes_bound,
        within_varying_edits(
            own["line"], other["line"], edits, _BLOCK_DIRECT_COMPARE_LIMIT
        ),
    )
    is_match = when(
        _is_candidate_pair(percent, shortest) & is_first_shared_block, within_threshold
    )

    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    results = []
    start = 0
    max_tiles = tile_counts.agg(F.max("tiles")).first()[0]
    while start < max_tiles:
        end = max(start, 1) * _STEP_GROWTH
        pending = seekers.filter(col("tiles") > start)
        if results:
            pending = lacking_keys(
                pending, reduce(DataFrame.union, results).select("id")
            )
        pending = pending.withColumn(
            SALT, explode(sequence(lit(start), F.least("tiles", lit(end)) - 1))
        )
        candidates = others.filter(col(SALT).between(start, end - 1))
        matched = _filter_matching_in_tile(
            pending.repartition(tasks, "key", SALT),
            candidates.repartition(tasks, "key", SALT),
            is_match,
        )
        results.append(materialize(matched.select("id", "own.place").distinct()))
        start = end
    return reduce(DataFrame.union, results)
