"""Classify themes with a naive Bayes model trained on reader-provided labels."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, when

from chatdigest.functions.text import ENGLISH_STOP_WORDS, StopWords
from chatdigest.functions.times import index_millis, to_millis
from chatdigest.models.themes import (
    ThemeModel,
    ThemeResult,
    hashed,
    log_probabilities,
    with_terms,
)
from chatdigest.operators.documents import Instant, filter_time_range_millis
from chatdigest.sources.scratch import materialize

MAX_THEMES = 256


def train_classifier(
    labelled: DataFrame, num_features: int = 1 << 18, smoothing: float = 4.0
) -> ThemeModel:
    """Train naive Bayes on rows with a ``theme`` and distinct ``terms``, hashed into ``num_features`` buckets."""
    class_counts = (
        labelled.groupBy("theme")
        .count()
        .orderBy("theme")
        .limit(MAX_THEMES + 1)
        .collect()
    )
    if len(class_counts) > MAX_THEMES:
        raise ValueError(f"The labels have more than {MAX_THEMES} themes")
    themes = [row.theme for row in class_counts]
    if not themes:
        return ThemeModel([], num_features, np.zeros(0, np.int32), np.zeros((1, 0)))
    occurrences = labelled.select(
        "theme", explode(hashed(col("terms"), num_features)).alias("feature")
    )
    count_exprs = (
        count_if(col("theme") == theme).alias(f"theme{i}")
        for i, theme in enumerate(themes)
    )
    # Collects at most one row per feature to the driver.
    feature_counts = (
        occurrences.groupBy("feature").agg(*count_exprs).toArrow().sort_by("feature")
    )
    feature_ids, *counts = (column.to_numpy() for column in feature_counts)
    count_matrix = np.vstack(
        [np.transpose(counts), [row["count"] for row in class_counts]]
    )
    return ThemeModel(
        themes, num_features, feature_ids, log_probabilities(count_matrix, smoothing)
    )


def classify_themes(
    index: DataFrame,
    labels: DataFrame,
    train_before: Instant,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> ThemeResult:
    """Train on labelled documents before ``train_before`` and predict a ``theme`` for every text that has terms.

    ``split`` is ``train``, ``unlabelled``, or ``test`` for the remaining labelled documents.
    Agreement (accuracy) is measured on the test split.
    """
    cutoff_ms = to_millis(train_before)
    training = with_terms(
        filter_time_range_millis(index, None, cutoff_ms - 1).join(labels, "doc_seq"),
        stop_words,
    )
    # Deduplicate first: copies of a text would make its rare words look like strong evidence.
    model = train_classifier(materialize(training.select("terms", "theme").distinct()))

    # Predict before joining the labels to avoid shuffling the text.
    predictions = with_terms(index, stop_words).withColumn(
        "theme", model.theme(index.sparkSession, col("terms"))
    )
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(index_millis(col("timestamp")) < cutoff_ms, "train")
        .otherwise("test")
    )
    joined = predictions.join(
        labels.withColumnRenamed("theme", "label"), "doc_seq", "left"
    )
    classified = materialize(
        joined.select("doc_seq", split.alias("split"), "theme", "label")
    )

    test_groups = classified.filter(col("split") == "test").groupBy("label")
    per_label = test_groups.agg(
        count("*").alias("size"), count_if(col("theme") == col("label")).alias("right")
    )
    total, correct_count, majority_count = per_label.agg(
        F.sum("size"), F.sum("right"), F.max("size")
    ).first()
    return ThemeResult.reported(
        classified.drop("label"), model, total, correct_count, majority_count
    )
