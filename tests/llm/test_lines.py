"""Tests for edit distance and line deduplication against brute-force references, using synthetic lines and typos."""

import random
from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    explode,
    levenshtein,
    lit,
    shiftright,
)

from chatdigest.llm import long_lines
from chatdigest.llm.edit_distance import within_edit_distance, within_varying_edits
from chatdigest.llm.lines import deduplicate_lines
from chatdigest.llm.subsequence import (
    MAX_BOUND_EDITS,
    as_masks,
    as_pieces,
    may_be_within_edit_distance,
)
from chatdigest.operators import joins
from chatdigest.sources import scratch
from tests.llm.brute_force import edit_distance, remove_repeated_lines
from tests.llm.corpus import documents, add_typos, generate_text, table
from tests.support import physical_plan, sorted_rows


@pytest.mark.parametrize("edits", [0, 1, 2, 5, 30])
def test_bit_parallel_edit_distance_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    left_texts = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 3, 8, 90])))
        for _ in range(600)
    ]
    right_texts = [
        add_typos(rng, text, rng.randrange(edits + 4)) for text in left_texts
    ]
    pairs = table(spark, first=left_texts, second=right_texts)
    for first, second, is_match in sorted_rows(
        pairs.withColumn(
            "near", within_edit_distance(col("first"), col("second"), edits)
        )
    ):
        assert is_match == (edit_distance(first, second) <= edits), (first, second)


@pytest.mark.parametrize(
    "edits, min_length, crowd, tile", [(2, 32, 16, 4096), (3, 4, 6, 9), (1, 16, 2, 3)]
)
def test_deduplication_matches_brute_force(
    spark, as_if_large, edits, min_length, crowd, tile
):
    rng = random.Random(edits)
    originals = [
        generate_text(rng, 20)[:length]
        for length in (3, 15, 16, 31, 32, 33, 47, 48, 64)
    ]
    lines = [
        add_typos(rng, rng.choice(originals), rng.randrange(edits + 3))
        for _ in range(360)
    ]
    lines += ["", " "] * 9
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result = deduplicate_lines(documents(spark, texts), edits, min_length, crowd, tile)
    assert sorted_rows(result, "doc_id", "text") == list(
        enumerate(remove_repeated_lines(texts, edits, min_length))
    )


def test_keeps_first_occurrence_of_frequent_and_very_long_lines(spark, stored_plans):
    rng = random.Random(4)
    footer = "Made-up footer number 0000 of a made-up site"
    long_line = generate_text(rng, 20_000)
    texts = [
        generate_text(rng, 12)
        + (f"\n{footer.replace('00', str(n % 90 + 10), 1)}" * (n % 3 == 0))
        for n in range(900)
    ]
    texts += [
        long_line,
        f"X{long_line[1:-1]}Y",
        f"X{long_line[1:60_000]}é{long_line[60_000:-1]}ZZZ",
    ]
    result = sorted_rows(
        deduplicate_lines(documents(spark, texts)), "doc_id", "n_removed"
    )
    assert [doc_id for doc_id, removed in result if removed] == [
        *range(3, 900, 3),
        901,
        902,
    ]
    assert not any(
        "Python" in plan or "Arrow" in plan or "NestedLoop" in plan
        for plan in stored_plans
    )


def test_search_splits_documents_into_lines_only_once(spark, stored_plans):
    short_line = "A made-up line of some forty characters"
    long_line = generate_text(random.Random(13), 40)
    texts = [
        f"{short_line}\n{long_line}",
        f"{short_line}!\n{long_line}!\n{short_line}\nown",
    ]
    assert sorted_rows(
        deduplicate_lines(documents(spark, texts)), "doc_id", "text"
    ) == [(0, texts[0]), (1, "own")]
    assert sum("split(text" in plan for plan in stored_plans) == 1


def test_removes_long_line_differing_by_one_word(spark):
    rng = random.Random(6)
    prefix = generate_text(rng, 70)
    suffix = generate_text(rng, 70)
    texts = [f"{prefix} morning {suffix}", f"own line\n{prefix} dusk {suffix}"]
    assert sorted_rows(
        deduplicate_lines(documents(spark, texts)), "doc_id", "text"
    ) == [(0, texts[0]), (1, "own line")]


def test_edit_threshold_is_five_percent_of_longer_line(spark):
    rng = random.Random(7)
    texts = []
    expected_removed = []
    for length, extra, replacement, layout in product(
        (59, 60, 64, 200, 639, 1024, 5000), (0, 1), ("#", ""), range(3)
    ):
        original, edits = (
            "".join(rng.choices("abcdeé😀 ", k=length)),
            length // 20 + extra,
        )
        positions = set(
            [
                range(edits),
                range(length - edits, length),
                range(9, length, length // edits)[:edits],
            ][layout]
        )
        assert len(positions) == edits
        pair = [
            original,
            "".join(
                replacement if pos in positions else char
                for pos, char in enumerate(original)
            ),
        ]
        texts += rng.sample(pair, 2)
        expected_removed += [0, 1 - extra]
    assert sorted_rows(
        deduplicate_lines(documents(spark, texts)), "doc_id", "n_removed"
    ) == list(enumerate(expected_removed))


@pytest.mark.parametrize("percent, edits", [(0, 2), (5, 3)])
def test_thousands_of_templated_lines_match_brute_force(spark, percent, edits):
    rng = random.Random(5)
    digits = np.array([rng.choices(range(10), k=7) for _ in range(6000)])
    # The letters between the digits make any shifted alignment cost more edits than substitutions.
    texts = [
        "A made-up receipt that has the number {}abc{}def{}ghi{}jkl{}mno{}pqr{}".format(
            *row
        )
        for row in digits
    ]
    expected = [
        (n, int(((digits[:n] != row).sum(axis=1) <= edits).any()))
        for n, row in enumerate(digits)
    ]
    assert (
        sorted_rows(
            deduplicate_lines(documents(spark, texts), percent=percent),
            "doc_id",
            "n_removed",
        )
        == expected
    )


def test_deduplicates_hot_bucket_without_materializing_pairs(spark, monkeypatch):
    rng = random.Random(8)
    row_counts = []
    original_write = scratch.write_table

    def spy_write(df, path):
        written = original_write(df, path)
        row_counts.append(written.count())
        return written

    monkeypatch.setattr(scratch, "write_table", spy_write)
    # All lines have the same characters. The letters between the digits make shifts cost more than substitutions.
    digits = np.array([rng.sample(range(8), 8) for _ in range(500)])
    texts = [
        "A made-up ticket with the number {}abc{}def{}ghi{}jkl{}mno{}pqr{}stu{}".format(
            *row
        )
        for row in digits
    ]
    expected = [
        (n, int(((digits[:n] != row).sum(axis=1) <= 3).any()))
        for n, row in enumerate(digits)
    ]
    assert (
        sorted_rows(
            deduplicate_lines(documents(spark, texts), tile=512), "doc_id", "n_removed"
        )
        == expected
    )
    assert max(row_counts) <= 10 * len(texts)


def test_prunes_unmatched_segments_before_join(spark, monkeypatch):
    rng = random.Random(14)
    row_counts = []
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition

    def spy_repartition(df, *args):
        if {"key", "visiting"} <= set(df.columns):
            row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    # Each line has 21 segments. The first near-duplicate matches at the same offsets, the second only when shifted.
    texts = ["".join(rng.choices("abcdeé😀 ", k=400)) for _ in range(300)]
    texts += [f"#{texts[0][1:]}", f"#{texts[1]}#"]
    result = sorted_rows(
        deduplicate_lines(documents(spark, texts)), "doc_id", "n_removed"
    )
    assert [doc_id for doc_id, removed in result if removed] == [300, 301]
    assert 0 < sum(row_counts) < 21 * len(texts) / 10


def test_earliest_lines_in_hot_bucket_are_not_searched_twice(spark, monkeypatch):
    rng = random.Random(15)
    candidate_ids = []
    original_search = long_lines._searched

    def spy_search(probes, candidates, *args):
        candidate_ids.extend(
            doc_id
            for (doc_id,) in sorted_rows(
                candidates.select("other.place.document.doc_id")
            )
        )
        return original_search(probes, candidates, *args)

    monkeypatch.setattr(long_lines, "_searched", spy_search)
    digits = [rng.sample(range(8), 8) for _ in range(60)]
    texts = [
        "A made-up ticket with the number {}abc{}def{}ghi{}jkl{}mno{}pqr{}stu{}".format(
            *row
        )
        for row in digits
    ]
    expected = list(enumerate(remove_repeated_lines(texts, 2, 32)))
    assert (
        sorted_rows(deduplicate_lines(documents(spark, texts)), "doc_id", "text")
        == expected
    )
    assert min(candidate_ids) == long_lines._LEADERS


def test_matches_line_in_shorter_length_class_on_any_intact_segment(spark):
    rng, texts = random.Random(16), []
    # 240 characters is the lower bound of a length class. These lines have 13 segments and a threshold of 12 edits.
    midpoints = [*range(9, 7 * 18, 18), *range(240 - 6 * 18 + 9, 240, 18)]
    for intact_pos, n_deletions, direction in product(
        midpoints, (1, 6, 9, 12), (1, -1)
    ):
        chars = rng.choices("abcdeé😀 ", k=240)
        edit_positions = [pos for pos in midpoints if pos != intact_pos][::direction]
        replacements = {
            pos: "" if i < n_deletions else "#" for i, pos in enumerate(edit_positions)
        }
        texts += rng.sample(
            [
                "".join(chars),
                "".join(replacements.get(*item) for item in enumerate(chars)),
            ],
            2,
        )
    result = sorted_rows(
        deduplicate_lines(documents(spark, texts)), "doc_id", "n_removed"
    )
    assert result == [(doc_id, doc_id % 2) for doc_id in range(len(texts))]


def test_only_ascii_whitespace_lines_count_as_blank(spark):
    blank = "\n \n\t\n\v\n\f\n\r\n \t\r"
    non_blank = "\u00a0\n\x1c\n\x00\n\u3000\n \tx"
    result = deduplicate_lines(documents(spark, [f"{blank}\n{non_blank}"] * 2))
    assert sorted_rows(result, "doc_id", "text") == [
        (0, f"{blank}\n{non_blank}"),
        (1, blank),
    ]


def test_subsequence_bound_prunes_dissimilar_pairs_without_false_negatives(spark):
    rng = random.Random(11)
    left_texts = []
    right_texts = []
    for length, edits in product(
        (1, 61, 62, 63, 124, 300, 900), (0, 1, 5, 46, 47, 108, 109, 232, 233)
    ):
        text = "".join(rng.choices("abcdefgé😀 ", k=length))
        pad = "/" * edits
        half_pad = pad[: edits // 2]
        cases = [
            (text, add_typos(rng, text, edits) or "a"),
            (text, pad + text),
            (half_pad + text, text + half_pad),
        ]
        for left, right in [
            *cases,
            (text, text + pad),
            (half_pad + text, text + "-" * len(half_pad)),
        ]:
            left_texts += [left, right]
            right_texts += [right, left]
    first = col("first")
    second = col("second")
    distance_col = col("distance")
    pairs = table(spark, first=left_texts, second=right_texts).select(
        first,
        second,
        as_masks(first).alias("masks"),
        F.length(first).alias("length"),
        as_pieces(second).alias("pieces"),
        levenshtein(first, second).alias("distance"),
    )
    with_thresholds = pairs.withColumn(
        "edits", explode(array(distance_col, shiftright(distance_col, 1) - 1))
    )
    result = with_thresholds.withColumn(
        "possible",
        may_be_within_edit_distance(
            *map(col, ["first", "length", "masks", "pieces", "edits"])
        ),
    )
    for left, right, distance, edits, is_candidate in sorted_rows(
        result, "first", "second", "distance", "edits", "possible"
    ):
        if distance <= edits or edits > MAX_BOUND_EDITS:
            assert is_candidate, (left, right)
        elif is_candidate:
            # Pairs that differ only by a moved substring pass the bound and are left to the full edit distance check.
            assert sorted(left) == sorted(right), (left, right, distance, edits)


def test_prunes_near_misses_in_hot_bucket_before_computing_edit_distance(
    spark, monkeypatch
):
    rng = random.Random(12)
    original_search = long_lines._searched

    def assert_within_threshold(*args):
        return assert_true(within_varying_edits(*args)).isNull()

    def guarded_search(*args):
        monkeypatch.setattr(long_lines, "within_varying_edits", assert_within_threshold)
        return original_search(*args)

    monkeypatch.setattr(long_lines, "_searched", guarded_search)
    # All lines have the same 400 characters, so the threshold is 20 edits. Each differing digit costs six edits.
    separators = ["".join(rng.choices("hijklmno", k=44)) for _ in range(8)]
    digits = np.array([rng.sample(range(8), 8) for _ in range(200)])
    texts = [
        "".join(separator + str(digit) * 6 for separator, digit in zip(separators, row))
        for row in digits
    ]
    expected = [
        (n, int(((digits[:n] != row).sum(axis=1) <= 3).any()))
        for n, row in enumerate(digits)
    ]
    assert (
        sorted_rows(deduplicate_lines(documents(spark, texts)), "doc_id", "n_removed")
        == expected
    )
    assert long_lines.within_varying_edits is assert_within_threshold


def test_filters_by_over_a_million_ids_without_shuffling_lines(
    spark, as_if_large, monkeypatch
):
    lines = spark.range(1 << 33, (1 << 33) + 3_300_000)
    target_ids = spark.range(1 << 33, (1 << 33) + 3_300_000, 3)
    filtered = long_lines._filter_by_ids(lines, target_ids)
    assert "BroadcastHashJoin" in physical_plan(
        filtered
    ) and "SortMergeJoin" not in physical_plan(filtered)
    monkeypatch.setattr(long_lines, "MAX_BROADCAST_KEYS", 0)
    for df in (filtered, long_lines._filter_by_ids(lines, target_ids)):
        assert sorted_rows(df.groupBy((col("id") % 3).alias("rest")).count()) == [
            (2, 1_100_000)
        ]


def test_long_lines_match_brute_force_when_length_class_spans_multiple_filters(
    spark, monkeypatch
):
    monkeypatch.setattr(long_lines, "_FILTER_WORDS", 30)
    rng = random.Random(9)
    original = generate_text(rng, 40)[:96]
    texts = [add_typos(rng, original, rng.randrange(1, 7)) for _ in range(80)]
    expected = list(enumerate(remove_repeated_lines(texts, 2, 32)))
    assert (
        sorted_rows(deduplicate_lines(documents(spark, texts)), "doc_id", "text")
        == expected
    )


def test_filters_stay_sparse_for_a_hundred_million_lines():
    length_classes = [
        (mantissa << shift, 2_500_000)
        for shift in range(3, 8)
        for mantissa in range(8, 16)
    ]
    passes = list(long_lines._plan_passes(length_classes, 5, 60))
    assert all(
        sum(search.words for search in searches) <= 4_000_000 for searches in passes
    )
    searches = [search for searches in passes for search in searches]
    assert all(
        2_500_000 * (search.edits + 1) <= 6 * search.words * search.parts
        for search in searches
    )


@pytest.mark.parametrize("tasks", [1, 7, 200])
def test_finds_all_candidates_without_broadcast_for_any_task_count(
    spark, stored_plans, tasks
):
    rng, texts = random.Random(17), []
    # Each pair shares one of its 13 segments, shifted as far as the edits in the other segments allow.
    midpoints = [*range(9, 7 * 18, 18), *range(240 - 6 * 18 + 9, 240, 18)]
    for intact_pos, template in product(midpoints, ("", "#", "#{}")):
        chars = rng.choices("abcdeé😀 ", k=240)
        replacements = {
            pos: template.format(chars[pos]) for pos in midpoints if pos != intact_pos
        }
        texts += [
            "".join(chars),
            "".join(replacements.get(*item) for item in enumerate(chars)),
        ]
    lines = documents(spark, texts).selectExpr(
        "doc_id AS id", "text AS line", "length(text) AS length"
    )
    (searches,) = long_lines._plan_passes([(240, len(texts))], 5, 60)
    entries = long_lines._candidate_entries(
        lines, list(long_lines._plan_segment_ranges(searches, tasks)), 8
    )
    candidate_pairs = sorted_rows(
        entries.groupBy("key").agg(F.min("id"), F.max("id")).drop("key")
    )
    assert candidate_pairs == [
        (line_id, line_id + 1) for line_id in range(0, len(texts), 2)
    ]
    assert not any("Broadcast" in plan for plan in stored_plans)


def test_filters_are_not_broadcast(spark, stored_plans):
    line = generate_text(random.Random(18), 60)
    assert sorted_rows(
        deduplicate_lines(documents(spark, [line, f"#{line}#"])), "doc_id", "n_removed"
    ) == [(0, 0), (1, 1)]
    probe_plan = next(plan for plan in stored_plans if "marks" in plan)
    assert "Broadcast" not in probe_plan


def test_large_length_class_is_split_across_tasks_and_covers_each_segment_once():
    passes = [
        list(long_lines._plan_segment_ranges(searches, 48))
        for searches in long_lines._plan_passes([(512, 6_000_000)], 5, 60)
    ]
    segments = [
        (seg_range.side, n)
        for ranges in passes
        for seg_range in ranges
        for n in range(seg_range.outer, seg_range.inner + 1)
    ]
    assert segments == [*product([0], range(15)), *product([1], range(14))]
    assert all(sum(seg_range.shares for seg_range in ranges) >= 24 for ranges in passes)


def test_long_string_fast_paths_preserve_exact_threshold(spark):
    rng = random.Random(10)
    texts = [
        rng.choice([generate_text(rng, n_words), "again " * n_words])
        for n_words in (0, 9, 60, 200, 400) * 20
    ]
    pairs = table(
        spark,
        first=texts,
        second=[add_typos(rng, text, rng.randrange(1, 60)) for text in texts],
    )
    first, second = col("first"), col("second")
    thresholds = (levenshtein(first, second) - delta for delta in (0, 1))
    result = pairs.filter(first != second).select(
        *(within_varying_edits(first, second, edits) for edits in thresholds)
    )
    assert set(sorted_rows(result.toDF("at_limit", "beyond"))) == {(True, False)}


def test_deduplication_matches_brute_force_when_keys_exceed_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    for name in ("having_keys", "lacking_keys"):
        monkeypatch.setattr(
            f"chatdigest.llm.lines.{name}",
            partial(getattr(joins, name), max_broadcast=-1),
        )
    texts = [
        f"A made-up receipt that has the number {number * 7919 % 10_000:04d}"
        for number in range(60)
    ]
    result = deduplicate_lines(documents(spark, texts))
    assert sorted_rows(result, "doc_id", "text") == list(
        enumerate(remove_repeated_lines(texts, 2, 32))
    )


def test_preserves_edge_case_rows_and_input_columns(odd):
    result = deduplicate_lines(odd.withColumn("n_lines", lit("replaced")))
    assert sorted_rows(result.drop("n_lines", "n_removed")) == sorted_rows(odd)
    assert sorted_rows(
        result.filter("doc_id < 3"), "doc_id", "n_lines", "n_removed"
    ) == [(0, 0, 0), (1, 1, 0), (2, 2, 0)]
    assert deduplicate_lines(odd.limit(0)).isEmpty()


def test_null_doc_id_sorts_first(spark):
    result = deduplicate_lines(
        documents(spark, ["same\nsame\nown", "same"], doc_id=[-5, None])
    )
    assert sorted_rows(result) == [(None, "same", 1, 0), (-5, "own", 3, 2)]
