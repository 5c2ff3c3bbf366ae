"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

This is a segment-partition join (Pass-Join; Li et al., 2011). A line is cut into one more segment than
edits are allowed, so any line near it holds one of the segments unchanged, and nearly in the same place.
Segments are indexed by length class and number. Each line probes the classes near its own length with
the substrings at those places, and candidates are verified by their edit distance.

Copies are reduced to their first occurrence beforehand, and from then on only hashes are shuffled until a line
has a candidate. No pairs are produced: a semi-join stops at the first earlier line that is near enough.

Lines from one template crowd into the same index entries. A large crowd is split by partitioning again
what is left of its lines without the text that they share, for as long as that saves comparisons. What
remains is divided by a second kind of signature, and then dealt out to several tasks. No step loses a pair.

Lines long enough to be allowed more than the fixed number of edits are joined in :mod:`chatdigest.llm.long_lines`.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    monotonically_increasing_id,
    overlay,
    posexplode,
    reverse,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from chatdigest.functions.literals import let
from chatdigest.llm.columns import document_key, indices
from chatdigest.llm.edit_distance import common_prefix_length, within_edit_distance
from chatdigest.llm.long_lines import long_repeats
from chatdigest.operators.joins import (
    SALT,
    having_keys,
    lacking_keys,
    salt_join_inputs,
    salted_lookup,
)
from chatdigest.operators.rows import top_per_group, with_column_once
from chatdigest.session import default_settings
from chatdigest.sources.scratch import materialize, stored

# Lengths are bucketed into classes of this width. Lines in the same class use the same segment positions.
_LENGTH_BUCKET_WIDTH = 16

# Oversized blocks are split this many times even if that saves no comparisons yet, to separate out outlier lines.
_FORCED_SPLITS = 2

# Lines are sorted by length and written in small Parquet pages, so length filters can skip pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}


def deduplicate_lines(
    documents: DataFrame,
    edits: int = 2,
    min_length: int = 32,
    crowd: int = 16,
    tile: int = 4096,
    percent: int = 5,
) -> DataFrame:
    """Remove duplicate lines from each ``text``, and add or overwrite the ``n_lines`` and ``n_removed`` columns.

    Lines are split on ``\\n`` and ordered by ``doc_id``, nulls first, then by position in the text. A line is removed
    if it equals an earlier line, or if both have at least ``min_length`` code points and are near duplicates, whether
    or not the earlier line is kept. Near duplicates have an edit distance of at most ``percent`` of the longer line's
    length, rounded down, or ``edits`` if that is greater. Blank lines are kept, and a null text stays null and has
    no lines. Duplicate rows count as one document and get the same result; different texts with the same id are
    ordered by hash. The output has one row per input row, with all other columns preserved.

    ``crowd`` and ``tile`` only affect performance. A block is large if it has more than ``crowd`` lines and oversized
    if it has more than ``tile``. A task compares a line with at most about ``tile`` others.
    """
    if not 0 <= percent <= 50:
        raise ValueError("The share of edits must be from 0 to 50 percent")
    retained = _retained_line_numbers(
        documents.select("doc_id", "text"), edits, min_length, crowd, tile, percent
    )
    keyed = documents.select(document_key().alias("document"), struct("*").alias("row"))

    def rebuild_document(lines: Column) -> Column:
        blank_numbers = F.filter(indices(size(lines)), lambda i: _is_blank(lines[i]))
        line_numbers = sort_array(
            concat(blank_numbers, coalesce("numbers", array().cast("array<int>")))
        )

        def build_row(retained_lines: Column) -> Column:
            n_lines = when(lines.isNotNull(), size(lines)).otherwise(0).cast("long")
            text = when(lines.isNotNull(), array_join(retained_lines, "\n"))
            with_counts = (
                col("row")
                .withField("n_lines", n_lines)
                .withField("n_removed", n_lines - size(retained_lines))
            )
            return with_counts.withField("text", text)

        return let(transform(line_numbers, lambda i: lines[i]), build_row)

    joined = keyed.join(retained, "document", "left")
    return with_column_once(
        joined, "rebuilt", let(split("row.text", "\n"), rebuild_document)
    ).select("rebuilt.*")


@stored
def _retained_line_numbers(
    documents: DataFrame,
    edits: int,
    min_length: int,
    crowd: int,
    tile: int,
    percent: int,
) -> DataFrame:
    """Return the ``numbers`` of the lines in each ``document`` that don't duplicate an earlier line."""
    distinct_lines = _distinct_lines(documents)
    length = col("length")
    long_threshold = math.ceil((edits + 1) * 100 / percent) if percent else math.inf
    short_lines = distinct_lines.filter(
        (length >= min_length) & (length < long_threshold)
    )

    entries = _split_large_blocks(
        _candidate_entries(short_lines, edits, crowd), edits, crowd, tile
    )
    duplicates = materialize(_find_near_duplicate_lines(entries, edits, crowd, tile))
    if percent:
        long_candidates = distinct_lines.filter(
            length >= max(min_length, long_threshold - edits - 1)
        )
        duplicates = duplicates.union(
            long_repeats(long_candidates, percent, long_threshold, tile)
        )
    retained = distinct_lines.select("place").join(duplicates, "place", "left_anti")
    return retained.groupBy("place.document").agg(
        collect_list("place.number").alias("numbers")
    )


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return the first occurrence of each line, with an ``id``. As a side effect, each file is sorted by length."""
    # Including a checksum in the leading sort key means the sort rarely has to compare full texts.
    lines = _explode_lines(documents).withColumn(
        "order", shiftleft(col("length").cast("long"), 32) + crc32("line")
    )
    first_occurrences = top_per_group(lines, ["order", "line"], ["place"], 1).drop(
        "order", "rank"
    )
    with default_settings(documents.sparkSession, _SMALL_PAGE_OPTIONS):
        return materialize(
            first_occurrences.withColumn("id", monotonically_increasing_id())
        )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its ``length`` and its position in the corpus (``place``)."""
    keyed = documents.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    position = struct("document", "number").alias("place")
    return lines.filter(~_is_blank(col("line"))).select(
        position, "line", F.length("line").alias("length")
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\n\v\f\r")) == ""


def _index_keys(text: Column, scope: Column, edits: int, bucket_width: int) -> Column:
    """Return the keys of a text's own segments, followed by its remaining probe keys."""

    def build_keys(length: Column) -> Column:
        own_segments = _segments(
            text,
            length,
            scope,
            floor(length / bucket_width),
            edits,
            bucket_width,
            shifted=False,
        )
        return array_union(
            own_segments["key"],
            _probe_keys(text, length, scope, edits, bucket_width)["key"],
        )

    return let(F.length(text), build_keys)


def _probe_keys(
    text: Column, length: Column, scope: Column, edits: int, bucket_width: int
) -> Column:
    """Return a probe for every substring of a text that could be a segment of a near duplicate."""
    classes = sequence(
        floor(greatest(length - edits, lit(0)) / bucket_width),
        floor((length + edits) / bucket_width),
    )
    return flatten(
        transform(
            classes,
            lambda c: _segments(
                text, length, scope, c, edits, bucket_width, shifted=True
            ),
        )
    )


def _segments(
    text: Column,
    length: Column,
    scope: Column,
    length_class: Column,
    edits: int,
    bucket_width: int,
    shifted: bool,
) -> Column:
    """Return the ``key``, ``start`` and ``width`` of the substrings at a length class's segment positions.

    In a near duplicate, some segment i is unchanged with at most i edits before it and ``edits - i`` after it.
    Segments are therefore anchored to the closer end of the text, and can shift by at most the smaller of the two.
    """

    def build_segments(width: Column) -> Column:
        segments = []
        for segment in range(edits + 1):
            offset = (
                width * segment
                if 2 * segment <= edits
                else length - width * (edits + 1 - segment)
            )
            max_shift = min(segment, edits - segment) if shifted else 0
            for start in (
                offset + (shift + 1) for shift in range(-max_shift, max_shift + 1)
            ):
                key = xxhash64(
                    scope, length_class, lit(segment), substring(text, start, width)
                )
                segments.append(
                    struct(key.alias("key"), start.alias("start"), width.alias("width"))
                )
        return array(*segments)

    return let(
        floor(length_class * bucket_width / (edits + 1)).cast("int"), build_segments
    )


def _build_index_entries(df: DataFrame, keys: Column, edits: int) -> DataFrame:
    """Explode to one row per ``key``. Only the own segments of an ``indexed`` input row stay ``indexed``."""
    exploded = df.select("*", posexplode(keys).alias("slot", "key"))
    return exploded.withColumn("indexed", col("indexed") & (col("slot") <= edits)).drop(
        "slot"
    )


def _find_candidate_blocks(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the keys where a line matches another's segment, with counts of ``lines`` and candidate ``pairs``."""
    pair_count = F.count("*").cast("double") * count_if("indexed")
    block_sizes = entries.groupBy("key", *extra_columns).agg(
        F.count("*").alias("lines"), pair_count.alias("pairs")
    )
    return materialize(block_sizes.filter("lines > 1 AND pairs > 0"))


def _join_candidate_blocks(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    sizes = blocks.select("key", "lines", "pairs")
    return salted_lookup(
        having_keys(entries, sizes.select("key")),
        sizes,
        ["key"],
        ["place"],
        size_column="lines",
    )


def _candidate_entries(distinct_lines: DataFrame, edits: int, crowd: int) -> DataFrame:
    """Return the index entries that belong to a candidate block. Text is fetched only for these lines."""
    keyed = materialize(
        distinct_lines.select(
            "place",
            _index_keys(col("line"), lit(0), edits, _LENGTH_BUCKET_WIDTH).alias("keys"),
        )
    )
    entries = _build_index_entries(
        keyed.withColumn("indexed", lit(True)), col("keys"), edits
    ).drop("keys")
    by_line = _join_candidate_blocks(entries, _find_candidate_blocks(entries)).groupBy(
        "place"
    )
    candidates = materialize(
        by_line.agg(
            collect_list(struct("key", "indexed", "lines", "pairs")).alias("entries")
        )
    )
    lines = having_keys(distinct_lines, candidates.select("place")).join(
        candidates, "place"
    )
    projections = when(
        array_max("entries.lines") > crowd, _alphabet_projections(col("line"), edits)
    )
    with_projections = materialize(lines.withColumn("projections", projections))
    return with_projections.select(
        "place", "line", "length", "projections", inline("entries")
    )


def _split_large_blocks(
    entries: DataFrame, edits: int, crowd: int, tile: int
) -> DataFrame:
    """Split large blocks by re-indexing their remaining text (``rest``), wherever that halves the candidate pairs.

    An attempt costs about as much as a hundred comparisons per line, so it is only made for blocks larger than
    a quarter of ``tile``, and then for the sub-blocks of those that were split.
    """
    columns = entries.columns
    finalized = []
    bucket_width = _LENGTH_BUCKET_WIDTH
    entries = entries.withColumns({"rest": col("line"), "scope": lit(0)})
    for depth in count():
        should_try_split = col("lines") > (crowd if depth else max(crowd, tile // 4))
        finalized.append(entries.filter(~should_try_split))
        large_blocks = entries.filter(should_try_split)
        if large_blocks.isEmpty():
            return reduce(DataFrame.union, (df.select(columns) for df in finalized))

        force_split = (col("lines") > tile) & lit(depth < _FORCED_SPLITS)
        limits = {"scope": col("key"), "allowed": when(~force_split, col("pairs") / 2)}
        parents = materialize(
            _strip_shared_text(large_blocks, edits, bucket_width).withColumns(limits)
        )
        bucket_width = 1
        keys = _index_keys(col("rest"), col("scope"), edits, bucket_width)
        sub_blocks = _find_candidate_blocks(
            _build_index_entries(parents.drop("key"), keys, edits), "scope", "allowed"
        )
        costs = sub_blocks.groupBy("scope", "allowed").agg(
            F.sum("pairs").alias("pairs")
        )
        unsplit = materialize(costs.filter("pairs > allowed").select("scope"))

        finalized.append(having_keys(parents, unsplit))
        children = _build_index_entries(
            lacking_keys(parents, unsplit).drop("key", "lines", "pairs"), keys, edits
        )
        entries = materialize(_join_candidate_blocks(children, sub_blocks))


def _strip_shared_text(entries: DataFrame, edits: int, bucket_width: int) -> DataFrame:
    """Remove the block's shared segment from each ``rest``, then the block's common prefix and suffix.

    This preserves the edit distance between near duplicates that align on that segment.
    """
    rest = col("rest")
    probes = let(
        F.length(rest),
        lambda length: _probe_keys(rest, length, col("scope"), edits, bucket_width),
    )
    matches = F.filter(probes, lambda probe: probe["key"] == col("key"))
    remainders = transform(
        matches, lambda match: overlay(rest, lit(""), match["start"], match["width"])
    )
    stripped = entries.withColumn("rest", explode(array_distinct(remainders)))

    block_stats = stripped.groupBy("key").agg(
        F.count("*").alias("members"),
        F.min(F.length(rest)).alias("shortest"),
        array(F.min(rest), F.max(rest)).alias("forwards"),
        array(F.min(reverse(rest)), F.max(reverse(rest))).alias("backwards"),
    )
    prefix_len, suffix_len = (
        common_prefix_length(col(name)[0], col(name)[1])
        for name in ("forwards", "backwards")
    )
    affixes = block_stats.select(
        "key",
        "members",
        prefix_len.alias("head"),
        least(prefix_len + suffix_len, "shortest").alias("shared"),
    )
    with_affixes = salted_lookup(
        stripped, materialize(affixes), ["key"], ["place"], size_column="members"
    )
    trimmed = substr(rest, col("head") + 1, F.length(rest) - col("shared"))
    return with_affixes.withColumn("rest", trimmed).select(entries.columns)


def _alphabet_projections(line: Column, edits: int) -> Column:
    """Return the hash and size of a line's projection onto each of ``2 * edits + 1`` disjoint alphabet subsets.

    An edit affects at most two subsets, so near duplicates have at least one identical projection.
    """
    n_subsets = 2 * edits + 1

    def project(characters: Column) -> Column:
        def project_subset(subset: Column) -> Column:
            projection = F.filter(
                characters, lambda character: F.ascii(character) % n_subsets == subset
            )
            return let(
                projection,
                lambda p: struct(
                    xxhash64(subset, p).alias("hash"), size(p).alias("size")
                ),
            )

        return transform(sequence(lit(0), lit(n_subsets - 1)), project_subset)

    return let(split(line, ""), project)


def _find_near_duplicate_lines(
    entries: DataFrame, edits: int, crowd: int, tile: int
) -> DataFrame:
    """Return the ``place`` of each line that is a near duplicate of an earlier line in one of its blocks."""
    signatures = when(col("lines") > crowd, col("projections.hash")).otherwise(
        array(lit(0).cast("long"))
    )
    exploded = entries.withColumn("part", explode(signatures))
    profile = struct("place", "line", "length", col("projections.size").alias("sizes"))
    index = exploded.filter("indexed").select("key", "part", profile.alias("other"))
    probes = exploded.select("key", "part", profile.alias("own"))
    index, probes = salt_join_inputs(
        index, probes, ["key", "part"], ["other.place"], tile
    )

    own, other = col("own"), col("other")
    size_diff = zeroifnull(
        sum(F.abs(own["sizes"][i] - other["sizes"][i]) for i in range(2 * edits + 1))
    )
    is_candidate = (size_diff + F.abs(own["length"] - other["length"]) <= 2 * edits) & (
        other["place"] < own["place"]
    )
    is_match = when(
        is_candidate, within_edit_distance(own["line"], other["line"], edits)
    )
    join_keys = ["key", "part", SALT]
    same_block = [col(f"probes.{name}") == col(f"index.{name}") for name in join_keys]
    matched = probes.alias("probes").join(
        index.alias("index").hint("merge"), [*same_block, is_match], "left_semi"
    )
    return matched.select("own.place").distinct()
