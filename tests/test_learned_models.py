"""Tests for the ML models, evaluated on held-out documents. Inline texts are synthetic."""

from collections import Counter, defaultdict
from itertools import product
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    sequence,
    transform,
)

from chatdigest.functions.times import to_millis
from chatdigest.models.classification import classify_themes, train_classifier
from chatdigest.models.discovery import discover_themes, fit_mixture
from chatdigest.models.length_fit import LengthFit
from chatdigest.models.sentences import (
    SentenceModel,
    learn_sentence_summaries,
    train_sentence_model,
)
from chatdigest.models.themes import ThemeModel
from chatdigest.operators.enrich import summarize
from chatdigest.plans import models, sql
from chatdigest.sources.dataset import Dataset
from tests import naive
from tests.support import (
    NOON,
    document,
    evaluate,
    make_df,
    message,
    sorted_rows,
    run_sql,
)

TRAIN_CUTOFF_MS = to_millis(models.TRAIN_BEFORE)
TRAIN_CUTOFF_SECONDS = TRAIN_CUTOFF_MS // 1000


def read_labelled_documents(data_dir):
    query = f"SELECT * FROM {sql.DOCUMENTS} LEFT JOIN theme_labels USING (doc_seq)"
    return {row["doc_seq"]: row for row in run_sql(data_dir, query).to_pylist()}


def commonest(values):
    return max(Counter(values).values())


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_classification_covers_all_texts_and_beats_majority_baseline(
    spark, request, data
):
    def get_split(row):
        if row["theme"] is None:
            return "unlabelled"
        return (
            "train"
            if row["event_ms"] is not None and row["event_ms"] < TRAIN_CUTOFF_MS
            else "test"
        )

    documents = read_labelled_documents(request.getfixturevalue(data))
    result = sorted_rows(
        models.theme_classification(spark, request.getfixturevalue(data))
    )
    expected = sorted(
        (n, get_split(row)) for n, row in documents.items() if naive.terms(row["text"])
    )
    assert [row[:2] for row in result] == expected
    assert {theme for _, _, theme in result} <= {
        documents[n]["theme"] for n, split, _ in result if split == "train"
    }
    if data == "sample_dir":
        test_pairs = [
            (documents[n]["theme"], theme)
            for n, split, theme in result
            if split == "test"
        ]
        baseline = commonest(label for label, _ in test_pairs) / len(test_pairs)
        assert mean(label == theme for label, theme in test_pairs) > baseline + 0.3


def test_classifier_ignores_test_labels_and_predicts_after_reload(spark, work):
    rows = [
        document(1, text="deploy build"),
        document(2, text="flight hotel"),
        document(3, TRAIN_CUTOFF_SECONDS, text="Hotel"),
    ]
    labels = [
        {"doc_seq": n, "theme": theme}
        for n, theme in enumerate(["release", "travel", "leaked"], 1)
    ]
    index_df = make_df(spark, "message_index", rows)
    result = classify_themes(
        index_df, make_df(spark, "theme_labels", labels), models.TRAIN_BEFORE
    )
    assert sorted_rows(result.documents) == [
        (1, "train", "release"),
        (2, "train", "travel"),
        (3, "test", "travel"),
    ]
    assert (result.labelled, result.agreement, result.baseline) == (1, 0.0, 1.0)
    result.model.save(spark, f"{work}/model")
    unseen_df = make_df(
        spark,
        "chat_messages",
        [message(1, "The FLIGHT is late"), message(2, "build it")],
    )
    assert sorted_rows(
        ThemeModel.load(spark, f"{work}/model").classify(unseen_df),
        "id_message",
        "theme",
    ) == [
        (1, "travel"),
        (2, "release"),
    ]


def test_classifier_uses_rarest_term_in_large_vocabulary(spark):
    common_terms = transform(
        sequence(lit(1), lit(40_000)), lambda n: concat(lit("common"), n)
    )
    theme = array(lit("release"), lit("travel"))[col("id").cast("int")]
    model = train_classifier(
        spark.range(2).select(
            array_append(common_terms, theme).alias("terms"), theme.alias("theme")
        )
    )
    messages_df = make_df(
        spark,
        "chat_messages",
        [message(1, "common7 release"), message(2, "common7 travel")],
    )
    assert sorted_rows(model.classify(messages_df), "id_message", "theme") == [
        (1, "release"),
        (2, "travel"),
    ]


def test_singleton_term_in_large_vocabulary_maps_to_its_document_cluster(spark):
    def make_term(prefix, suffix):
        return concat_ws("_", lit(prefix), col("id") % 2, suffix)

    cardinalities = {"a": 2, "b": 3, "c": 4, "d": 1500}
    shared_terms = [
        make_term(prefix, pmod(F.hash("id", lit(prefix)), lit(count)))
        for prefix, count in cardinalities.items()
    ]
    df = spark.range(6000).withColumn("once", array(make_term("once", col("id"))))
    model = fit_mixture(
        df.select(concat(array(*shared_terms), "once").alias("terms")),
        clusters=2,
        features=1 << 20,
    )
    cluster = model.theme_number(spark, col("once"))
    assert (
        abs(df.agg(avg((cluster == col("id") % 2).cast("int"))).first()[0] - 0.5) > 0.45
    )


def test_sentence_model_uses_rare_first_word_in_large_vocabulary(spark):
    first_words = ["".join(letters) for letters in product("bcdfghjk", repeat=3)]
    rows = [
        document(1, text=f"{word} one. {word} two.", summary="else")
        for word in first_words * 3
    ]
    rows += [
        document(2, text=text, summary="zzz won")
        for text in ["Bcd one. Zzz won.", "Zzz won. Bcd one."] * 2
    ]
    model = train_sentence_model(make_df(spark, "message_index", rows))
    assert (
        evaluate(spark, model.summarize, ["Kjh one. Zzz two.", "Zzz two. Kjh one."])
        == ["Zzz two."] * 2
    )


def test_theme_is_null_without_training_labels(spark):
    index_df = make_df(spark, "message_index", [document(1)])
    result = classify_themes(index_df, make_df(spark, "theme_labels", []), "2030-01-01")
    assert sorted_rows(result.documents) == [(1, "unlabelled", None)]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_discovered_themes_are_consistent_and_agree_with_labels(spark, request, data):
    dataset = Dataset(spark, request.getfixturevalue(data))
    documents = read_labelled_documents(dataset.root)
    result = discover_themes(dataset.index(), dataset.theme_labels())
    clusters, cluster_by_text = defaultdict(list), {}
    for doc_seq, cluster, keywords in sorted_rows(result.documents):
        clusters[cluster, keywords].append(documents[doc_seq])
        assert (
            cluster_by_text.setdefault(documents[doc_seq]["text"].lower(), cluster)
            == cluster
            in range(8)
        )
    assert sum(map(len, clusters.values())) == sum(
        bool(naive.terms(row["text"])) for row in documents.values()
    )
    assert len(clusters) == len({cluster for cluster, _ in clusters})
    for (_, keywords), members in clusters.items():
        keyword_list = keywords.split(" ")
        assert len(set(keyword_list)) == len(keyword_list) <= 5
        assert set(keyword_list) <= {
            term for row in members for term in naive.terms(row["text"])
        }
    if data == "sample_dir":
        labels = [
            [row["theme"] for row in members if row["theme"]]
            for members in clusters.values()
        ]
        assert result.agreement == pytest.approx(
            sum(map(commonest, labels)) / sum(map(len, labels))
        )
        assert result.agreement > result.baseline + 0.25


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_sentence_model_beats_first_sentence_baseline(spark, request, data):
    def dice_score(sentence, summary):
        sentence_terms = set(naive.terms(sentence))
        summary_terms = set(naive.terms(summary))
        return (
            2
            * len(sentence_terms & summary_terms)
            / (len(sentence_terms) + len(summary_terms) or 1)
        )

    documents = read_labelled_documents(request.getfixturevalue(data))
    sentences_by_doc = {
        n: naive.sentences(row["text"] or "")
        for n, row in documents.items()
        if (row["event_ms"] or 0) >= TRAIN_CUTOFF_MS
    }
    result = sorted_rows(
        models.learned_sentence_summaries(spark, request.getfixturevalue(data))
    )
    assert [row[:2] for row in result] == sorted(
        (n, len(sentences))
        for n, sentences in sentences_by_doc.items()
        if len(sentences) >= 2
    )
    assert all(
        summary == sentences_by_doc[n][position - 1]
        for n, _, position, summary in result
    )
    if data == "sample_dir":
        references = {n: row["summary"] for n, row in documents.items()}
        assert (
            mean(
                dice_score(summary, references[n])
                - dice_score(sentences_by_doc[n][0], references[n])
                for n, _, _, summary in result
            )
            > 0.2
        )


def test_sentence_model_ignores_test_summaries_and_summarizes_after_reload(spark, work):
    orderings = ["Hello there. Decision: ship it.", "Decision: ship it. Hello there."]
    rows = [
        document(n, NOON, text=orderings[n % 2], summary="decision ship")
        for n in range(4)
    ]
    rows += [
        document(n, TRAIN_CUTOFF_SECONDS, text=orderings[0], summary="hello")
        for n in range(4, 20)
    ]
    result = learn_sentence_summaries(
        make_df(spark, "message_index", rows), models.TRAIN_BEFORE
    )
    assert (result.overlap, result.first_sentence_overlap) == (0.0, 1.0)
    result.model.save(spark, f"{work}/model")
    texts = ["Hello again. Decision: wait a bit. Bye now.", "Just one", " ", None]
    messages_df = make_df(
        spark, "chat_messages", [message(n, text) for n, text in enumerate(texts)]
    )
    summaries_df = summarize(
        messages_df, summarizer=SentenceModel.load(spark, f"{work}/model").summarize
    )
    expected = ["Decision: wait a bit.", "Just one", "", "No text"]
    assert sorted_rows(summaries_df, "id_message", "summary") == list(
        enumerate(expected)
    )


def test_length_fit_recovers_power_law_and_has_zero_slope_for_constant_text_length(
    spark,
):
    def build_index(*length_pairs):
        return make_df(
            spark,
            "message_index",
            [document(1, text_length=t, summary_length=s) for t, s in length_pairs],
        )

    fit = LengthFit.of(build_index((4, 2), (100, 10), (900, 30), (0, 7), (5, None)))
    assert (fit.intercept, fit.slope) == pytest.approx((0, 0.5))
    constant_length_df = build_index((7, 1), (7, 4), (7, 16))
    assert LengthFit.of(constant_length_df).slope == 0
    comparisons = sorted_rows(
        LengthFit.of(constant_length_df).compare(constant_length_df), "ratio", "unusual"
    )
    assert [is_outlier for _, is_outlier in comparisons] == [True, False, True]
