"""Tests for ROUGE scores against hand-computed values and a reference implementation. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import upper

from chatdigest.models.evaluation import evaluate_summarizer
from chatdigest.plans import models, sql
from tests.support import document, make_df, sorted_rows, run_sql


def f1_scores(candidate, reference):
    def count_ngram_overlap(n):
        left, right = (
            Counter(zip(*(tokens[start:] for start in range(n))))
            for tokens in (candidate, reference)
        )
        return (left & right).total(), left.total() + right.total()

    lcs_row = [0] * (len(reference) + 1)
    for token in candidate:
        prev_row, lcs_row = lcs_row, [0]
        for i, reference_token in enumerate(reference):
            lcs_row.append(
                prev_row[i] + 1
                if token == reference_token
                else max(prev_row[i + 1], lcs_row[-1])
            )
    counts = [
        count_ngram_overlap(1),
        count_ngram_overlap(2),
        (lcs_row[-1], len(candidate) + len(reference)),
    ]
    return tuple(2 * matched / total if total else None for matched, total in counts)


def test_scores_and_means_match_hand_computed_values(spark):
    pairs = [
        ("The cat. The mat", "the mat THE cat sat"),
        ("?!", ""),
        ("one", "ONE"),
        ("", "x"),
        ("x", None),
    ]
    rows = [
        document(doc_seq, text=text, summary=summary)
        for doc_seq, (text, summary) in enumerate(pairs)
    ]
    result = evaluate_summarizer(make_df(spark, "message_index", rows), upper)
    assert sorted_rows(result.documents) == [
        (0, 8 / 9, 4 / 7, 4 / 9),
        (1, None, None, None),
        (2, 1, None, 1),
    ]
    assert result.means == pytest.approx(
        {"rouge_1": 17 / 18, "rouge_2": 4 / 7, "rouge_l": 13 / 18}
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_document_scores_match_reference_implementation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = f"""
        SELECT doc_seq, {sql.tokens(sql.summary("text"))} AS candidate, {sql.tokens("summary")} AS stored
        FROM message_index WHERE text <> '' AND summary IS NOT NULL"""
    expected = [
        (doc_seq, *f1_scores(*token_lists))
        for doc_seq, *token_lists in sorted_rows(run_sql(data_dir, query))
    ]
    assert sorted_rows(models.summarizer_evaluation(spark, data_dir)) == expected
