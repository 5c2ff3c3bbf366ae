"""Test benchmark decontamination against a brute-force all-pairs comparison. All items and documents are synthetic."""

import random

import duckdb
import pytest

from chatdigest.llm.binomial import binomial_cdf
from chatdigest.llm.columns import exclude_documents
from chatdigest.llm.decontamination import (
    decontaminate,
    find_contamination,
    min_signature_matches,
)
from chatdigest.llm.sql import CONTAINED_ITEMS_SQL
from tests.llm.brute_force import shingles
from tests.llm.corpus import documents, generate_text, reworded, table
from tests.support import sorted_rows

MATCH_COLUMNS = ["doc_id", "item_id", "shared_shingles", "item_shingles"]


def benchmark(spark, texts):
    return table(spark, item_id=range(len(texts)), text=texts)


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_finds_exactly_the_pairs_at_or_above_threshold(
    spark, as_if_large, stored_plans, max_broadcast
):
    rng = random.Random(1)
    items = [
        generate_text(rng, num_words)
        for num_words in (14, 20, 35, 60, 300)
        for _ in range(3)
    ]
    passages = [reworded(rng, rng.choice(items), rng.randrange(5)) for _ in range(200)]
    texts = [
        f"{generate_text(rng, rng.choice([1, 50, 3000]))} {passage}"
        for passage in passages
    ]
    shingle_sets = [
        [shingles(text.split()) for text in side] for side in (texts, items)
    ]
    pairs = [
        (doc_id, item_id, len(doc & item), len(item))
        for doc_id, doc in enumerate(shingle_sets[0])
        for item_id, item in enumerate(shingle_sets[1])
    ]
    matches_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), max_broadcast=max_broadcast
    )
    assert sorted_rows(matches_df, *MATCH_COLUMNS) == [
        pair for pair in pairs if 100 * pair[2] >= 75 * pair[3]
    ]
    assert not any("Python" in plan or "Arrow" in plan for plan in stored_plans)


def test_ignores_case_and_punctuation_and_threshold_is_inclusive(spark):
    texts = [
        "So: ONE, two\nthree (four) five-six seven!",
        "one two three four five six",
        "tiny item",
        "a tiny item",
    ]
    benchmark_df = benchmark(
        spark, ["one two three four five six seven eight", "Tiny item."]
    )
    matches_df = find_contamination(documents(spark, texts), benchmark_df)
    assert sorted_rows(matches_df, *MATCH_COLUMNS) == [
        (0, 0, 3, 4),
        (2, 1, 1, 1),
        (3, 1, 1, 1),
    ]


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_finds_items_shorter_than_shingle_width(spark, max_broadcast):
    filler = generate_text(random.Random(2), 300)
    items = ["Zebra", "red fox", "an old owl", "the very last word"]
    texts = [
        f"zebra {filler}",
        f"{filler} RED, fox {filler}",
        "see an old owl",
        f"{filler} the very last word",
    ]
    texts += [f"zebras fox red {filler} an owl the very last"]
    corpus_df = documents(spark, texts)
    benchmark_df = benchmark(spark, items)
    expected = [(i, i, 1, 1) for i in range(4)]
    assert (
        sorted_rows(
            find_contamination(corpus_df, benchmark_df, max_broadcast=max_broadcast),
            *MATCH_COLUMNS,
        )
        == expected
    )
    with duckdb.connect() as connection:
        connection.register("documents", corpus_df.toArrow())
        connection.register("benchmark", benchmark_df.toArrow())
        assert (
            sorted(row[:4] for row in connection.sql(CONTAINED_ITEMS_SQL).fetchall())
            == expected
        )


def test_handles_edge_cases_and_empty_input(spark, odd):
    texts = [
        None,
        "",
        "?!",
        "row is here twice over",
        "row is here twice over",
        "one has no id at all",
    ]
    benchmark_df = table(
        spark,
        item_id=[0, 1, 2, 3, 3, None],
        text=texts,
        doc_id=[7] * 6,
        wanted=["mine"] * 6,
    )
    assert sorted_rows(find_contamination(odd, benchmark_df), *MATCH_COLUMNS) == [
        (None, None, 2, 2),
        (90, 3, 1, 1),
    ]
    assert sorted_rows(decontaminate(odd, benchmark_df)) == sorted_rows(
        odd.filter("doc_id < 90")
    )
    contaminated_df = find_contamination(odd, benchmark_df).select("document")
    assert sorted_rows(
        exclude_documents(odd, contaminated_df, max_broadcast=0)
    ) == sorted_rows(odd.filter("doc_id < 90"))
    assert sorted_rows(decontaminate(odd, benchmark_df.limit(0))) == sorted_rows(odd)
    assert decontaminate(odd.limit(0), benchmark_df).isEmpty()


@pytest.mark.parametrize("overlap", [8, 30, 5000])
def test_min_signature_matches_is_highest_within_false_negative_rate(overlap):
    min_matches = min_signature_matches(overlap, 0.7, 1e-4)
    assert (
        binomial_cdf(min_matches - 1, overlap, 0.7)
        <= 1e-4
        < binomial_cdf(min_matches, overlap, 0.7)
    )


def test_document_containing_entire_benchmark_matches_each_item_once(spark):
    items = [
        " ".join(f"q{item_id}w{position}" for position in range(20))
        for item_id in range(3000)
    ]
    corpus_df = documents(spark, ["\n".join(items)] * 2, doc_id=[7, 7])
    matches_df = find_contamination(
        corpus_df, table(spark, item_id=range(len(items)), text=items)
    )
    assert sorted_rows(matches_df, "doc_id", "item_id", "shared_shingles") == [
        (7, item_id, 16) for item_id in range(len(items))
    ]
