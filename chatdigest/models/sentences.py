"""A lightweight extractive summariser, trained on stored summaries to select a message's key sentence."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    avg,
    coalesce,
    col,
    count,
    element_at,
    explode,
    floor,
    least,
    length,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    right,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from chatdigest.functions.literals import literal
from chatdigest.functions.text import (
    ENGLISH_STOP_WORDS,
    StopWords,
    distinct_terms,
    sentences,
)
from chatdigest.functions.times import to_millis
from chatdigest.operators.documents import Instant, filter_time_range_millis
from chatdigest.operators.rows import with_column_once
from chatdigest.sources.scratch import materialize

# Features are hashed into this many buckets, so the model size is independent of the vocabulary.
NUM_FEATURES = 1 << 14

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SentenceModel:
    """A linear model over hashed sentence features. The highest-scoring sentence is the summary."""

    weights: list[float]

    def best_position(self, text_sentences: Column) -> Column:
        """Return the 1-based position of the highest-scoring sentence in an array. Ties go to the earliest."""
        weights = literal(self.weights, "array<double>")

        def sort_key(sentence: Column, position: Column) -> Column:
            features = _sentence_features(sentence, position, size(text_sentences))
            score = aggregate(
                features, lit(0.0), lambda acc, feature: acc + weights[feature]
            )
            return struct(-score, (position + 1).alias("position"))

        return array_min(transform(text_sentences, sort_key))["position"]

    def summarize(self, text: Column) -> Column:
        """Return the highest-scoring sentence of a text. Usable as a summariser in batch and streaming jobs."""

        def select_best(text_sentences: Column) -> Column:
            return try_element_at(text_sentences, self.best_position(text_sentences))

        return coalesce(transform(array(sentences(text)), select_best)[0], lit(""))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new Parquet table."""
        weights = posexplode(literal(self.weights, "array<double>")).alias(
            "trait", "weight"
        )
        spark.range(0, 1, numPartitions=1).select(weights).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentenceModel":
        """Load a saved model."""
        return cls(
            spark.read.parquet(path).toArrow().sort_by("trait")["weight"].to_pylist()
        )


@dataclass(frozen=True)
class SentenceResult:
    """The selected sentences, their mean overlap with the stored summaries, and the first-sentence baseline."""

    documents: DataFrame
    model: SentenceModel
    overlap: float | None
    first_sentence_overlap: float | None


def train_sentence_model(
    index: DataFrame, stop_words: StopWords = ENGLISH_STOP_WORDS, reg_param: float = 2.0
) -> SentenceModel:
    """Fit a ridge regression that predicts each sentence's overlap with its document's stored summary.

    The normal equations are aggregated in a single scan. Only the first-word feature has high cardinality, so
    they have at most a few entries per hash bucket. ``reg_param`` shrinks the weights of rare features towards 0.
    """
    documents = _with_sentences(index.filter(col("summary").isNotNull()), stop_words)
    exploded = documents.select(
        "wanted", "split", posexplode("split").alias("position", "sentence")
    )
    features = _sentence_features(
        col("sentence"), col("position"), size("split")
    ).alias("traits")
    featurized = exploded.select(
        features, "wanted", distinct_terms(col("sentence"), stop_words).alias("found")
    )
    examples = featurized.groupBy("traits").agg(
        count("*").alias("count"),
        F.sum(_dice_coefficient(col("found"), col("wanted"))).alias("overlap"),
    )
    gram_rows = examples.withColumn("row", explode("traits"))
    cells = gram_rows.select(
        "*", posexplode("traits").alias("place", "column")
    ).groupBy("row", "column")
    equations = cells.agg(
        F.sum("count"), F.sum(when(col("place") == 0, col("overlap")).otherwise(0.0))
    )
    row_idx, col_idx, counts, overlaps = (
        values.to_numpy() for values in equations.toArrow()
    )

    def matvec(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_idx, counts * weights[col_idx], NUM_FEATURES)
            + reg_param * weights
        )

    return SentenceModel(
        _conjugate_gradients(matvec, np.bincount(row_idx, overlaps, NUM_FEATURES))
        .round(6)
        .tolist()
    )


def learn_sentence_summaries(
    index: DataFrame, train_before: Instant, stop_words: StopWords = ENGLISH_STOP_WORDS
) -> SentenceResult:
    """Train on the documents before ``train_before``, then summarise the remaining multi-sentence documents."""
    cutoff_ms = to_millis(train_before)
    model = train_sentence_model(
        filter_time_range_millis(index, None, cutoff_ms - 1), stop_words
    )
    holdout = _with_sentences(
        filter_time_range_millis(index, cutoff_ms, None), stop_words
    )
    predictions = holdout.withColumn("chosen", model.best_position(col("split")))
    summary = element_at("split", col("chosen"))
    summarised = materialize(
        predictions.select(
            "doc_seq",
            size("split").alias("sentences"),
            "chosen",
            summary.alias("summary"),
            _dice_coefficient(distinct_terms(summary, stop_words), col("wanted")).alias(
                "overlap"
            ),
            _dice_coefficient(
                distinct_terms(col("split")[0], stop_words), col("wanted")
            ).alias("first_overlap"),
        )
    )
    overlap, first_overlap = summarised.agg(
        avg("overlap"), avg("first_overlap")
    ).first()
    logger.info(
        "Chosen sentences overlap the stored summaries by %s, first sentences by %s",
        overlap,
        first_overlap,
    )
    return SentenceResult(
        summarised.drop("overlap", "first_overlap"), model, overlap, first_overlap
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for x. The linear operator must be symmetric positive definite."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (squared_norm := residual @ residual) > 1e-20 * (rhs @ rhs):
        product = matvec(direction)
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution


def _with_sentences(index: DataFrame, stop_words: StopWords) -> DataFrame:
    """Filter to multi-sentence documents, adding the sentences as ``split`` and the summary terms as ``wanted``."""
    multi_sentence = with_column_once(index, "split", sentences(col("text"))).filter(
        size("split") >= 2
    )
    return multi_sentence.withColumn(
        "wanted", distinct_terms(coalesce("summary", lit("")), stop_words)
    )


def _sentence_features(
    sentence: Column, position: Column, num_sentences: Column
) -> Column:
    """Return hashed feature indices for a sentence's position, length, first word and final punctuation."""
    features = {
        "place": least(position, lit(5)),
        "following": least(num_sentences - position - 1, lit(5)),
        "length": floor(log2(length(sentence))),
        "opening": lower(regexp_extract(sentence, r"\p{L}+", 0)),
        "closing": regexp_extract(right(sentence, lit(1)), "[.!?]", 0),
    }
    return array(
        *(
            pmod(F.hash(lit(name), value), lit(NUM_FEATURES))
            for name, value in features.items()
        )
    )


def _dice_coefficient(terms: Column, target: Column) -> Column:
    """Return the Dice coefficient of two arrays of distinct terms, or 0 if both are empty."""
    return zeroifnull(
        try_divide(2 * size(array_intersect(terms, target)), size(terms) + size(target))
    )
