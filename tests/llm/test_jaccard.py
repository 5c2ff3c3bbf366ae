"""Test the Jaccard similarity join against a brute-force all-pairs comparison. All texts and variants are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatdigest.llm import jaccard
from chatdigest.llm.divide_skip import InvertedLists, merge_skip
from chatdigest.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    link_counts,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, reworded
from tests.support import sorted_rows

SMALL_SETS = st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14)


@pytest.fixture(scope="module")
def texts():
    """A shuffled mix of a near-duplicate cluster, a chain of edits, texts sharing a passage, exact duplicates and unrelated texts."""
    rng = random.Random(1)
    original = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 60)]
    for _ in range(25):
        chain.append(reworded(rng, chain[-1], 1))
    corpus = [reworded(rng, original, rng.randrange(7)) for _ in range(80)] + chain
    corpus += [
        f"{passage} {generate_text(rng, rng.randrange(4, 30))}" for _ in range(40)
    ]
    corpus += ["Just three words", "just\tTHREE  words", "É a", "é a"] + [
        generate_text(rng, 30) for _ in range(20)
    ] * 2
    rng.shuffle(corpus)
    return corpus


@settings(deadline=None, derandomize=True)
@given(SMALL_SETS, st.integers(1, 12))
def test_merge_skip_matches_brute_force_counts(posting_lists, threshold):
    values, cursors, totals = [], [], Counter()
    for i, postings in enumerate(posting_lists):
        cursors.append((len(values), len(values) + len(postings), i % 3 + 1))
        values += sorted(postings)
        totals.update(dict.fromkeys(postings, i % 3 + 1))
    assert list(merge_skip(values, cursors, threshold)) == sorted(
        item for item in totals.items() if item[1] >= threshold
    )


@settings(deadline=None, derandomize=True)
@given(SMALL_SETS, st.sampled_from([30, 75, 100]))
def test_search_returns_exactly_the_similar_sets_with_overlaps(sets, min_percent):
    sets.sort(key=len)
    set_ids = np.arange(len(sets))
    index = InvertedLists(
        [np.array(sorted(members)) for members in sets], set_ids % 4 > 0, min_percent
    )
    for query_id, query_set in enumerate(sets):
        candidate_mask = (set_ids % 4 > 0) & (set_ids != query_id)
        similar_ids = [
            i
            for i in set_ids[candidate_mask]
            if 100 * len(query_set & sets[i]) >= min_percent * len(query_set | sets[i])
        ]
        assert list(index.search(query_id, candidate_mask)) == [
            (i, len(query_set & sets[i])) for i in similar_ids
        ]


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_sets": 9}, {"width": 3, "min_percent": 85, "chunk_shingles": 2000}],
)
def test_groups_match_brute_force_connected_components(
    spark, as_if_large, texts, options
):
    join_settings = JoinSettings(**options)
    shingle_sets = brute_force.build_shingle_sets(
        dict(enumerate(texts)), join_settings.width
    )
    components = brute_force.connected_components(
        shingle_sets,
        brute_force.find_jaccard_pairs(shingle_sets, join_settings.min_percent),
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]
    assert (
        sorted_rows(near_duplicate_groups(documents(spark, texts), join_settings))
        == expected
    )


def test_join_finds_all_similar_pairs_of_distinct_sets(spark, texts):
    shingle_sets = brute_force.build_shingle_sets(dict(enumerate(texts)))
    canonical_ids = {
        doc_id: min(
            other_id
            for other_id in shingle_sets
            if shingle_sets[other_id] == shingle_sets[doc_id]
        )
        for doc_id in shingle_sets
    }
    pairs = brute_force.find_jaccard_pairs(shingle_sets)
    expected = sorted(
        (a, b, similarity)
        for (a, b), similarity in pairs.items()
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    )
    assert (
        sorted_rows(similar_pairs(documents(spark, texts), JoinSettings(chunk_sets=30)))
        == expected
    )


def test_link_counts_match_brute_force_with_duplicates_and_edge_cases(spark, texts):
    rows = [*enumerate(texts + texts[:30] * 2), (0, texts[1]), (900, None), (901, " ")]
    pairs = brute_force.find_jaccard_pairs(
        brute_force.build_shingle_sets({i: text for i, (_, text) in enumerate(rows)})
    )
    counts = Counter(i for pair in pairs for i in pair)
    expected = [(doc_id, counts[i]) for i, (doc_id, _) in enumerate(rows)]
    doc_ids, input_texts = zip(*rows, rows[2], (None, texts[3]))
    counts_df = link_counts(
        documents(
            spark, input_texts, doc_id=doc_ids, a=input_texts, n_links=input_texts
        )
    )
    assert Counter(sorted_rows(counts_df)) == Counter(
        [*expected, expected[2], (None, 0)]
    )
    assert link_counts(documents(spark, [])).isEmpty()


def test_shared_long_passage_alone_generates_no_candidate_pairs(spark, monkeypatch):
    rng = random.Random(2)
    routed_rows = []
    original_roles = jaccard._roles
    monkeypatch.setattr(
        jaccard,
        "_roles",
        lambda routes: routed_rows.extend(sorted_rows(original_roles(routes), "asks"))
        or original_roles(routes),
    )
    passage = generate_text(rng, 84)
    texts = [
        f"{passage} {' '.join(f'{doc_id}.{position}' for position in range(20))}"
        for doc_id in range(600)
    ]
    assert (
        near_duplicate_groups(documents(spark, texts))
        .filter("component_id <> doc_id")
        .isEmpty()
    )
    assert not routed_rows


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "i j k l m n", "i j k l m n o"]
    assert sorted_rows(near_duplicate_groups(documents(spark, texts))) == [
        (0, 3, 0),
        (1, 4, 0),
        (2, 2, 2),
        (3, 3, 3),
    ]


def test_handles_edge_cases_and_empty_input(odd):
    shingle_counts = [0, 0, 0, 1, 1, 1, 3]
    expected = [
        (None, 3, None),
        *((doc_id, count, doc_id) for doc_id, count in enumerate(shingle_counts)),
        (90, 2, 90),
        (90, 2, 90),
    ]
    assert sorted_rows(near_duplicate_groups(odd)) == expected
    assert sorted_rows(
        drop_near_duplicates(
            odd.union(odd.filter("doc_id = 6").replace(6, 7, "doc_id"))
        )
    ) == sorted_rows(odd)
    assert near_duplicate_groups(odd.limit(0)).isEmpty()
