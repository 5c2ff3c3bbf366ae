"""The naive Bayes theme model shared by classification and discovery.

Each theme has its own distribution over a message's distinct terms. Terms are hashed into a
fixed number of features, so the model can be broadcast regardless of vocabulary size, and
prediction needs no shuffle and works on streaming DataFrames.
"""

import logging
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, get, lit, pmod, size, transform

from chatdigest.functions.text import ENGLISH_STOP_WORDS, StopWords, distinct_terms
from chatdigest.operators.rows import with_column_once

# Pickle the array helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ThemeModel:
    """A theme classifier. ``weights`` holds log probabilities: one row per ``seen`` feature, then the priors."""

    themes: list[str]
    features: int
    seen: np.ndarray
    weights: np.ndarray

    def theme_number(self, spark: SparkSession, terms: Column) -> Column:
        """Return the index in ``themes`` of the most likely theme for an array of distinct terms."""
        broadcast_model = spark.sparkContext.broadcast((self.seen, self.weights))

        @arrow_udf("int")
        def predict(feature_lists: pa.Array) -> pa.Array:
            seen_features, weights = broadcast_model.value
            doc_idx, weight_idx = incidence_indices(feature_lists, seen_features)
            return pa.array(
                scatter_add(doc_idx, weights, weight_idx, len(feature_lists)).argmax(
                    axis=1
                ),
                pa.int32(),
            )

        return predict(hashed(terms, self.features))

    def theme(self, spark: SparkSession, terms: Column) -> Column:
        """Return the most likely theme for an array of distinct terms, or null if the model has no themes."""
        if not self.themes:
            return lit(None).cast("string")
        return get(lit(self.themes), self.theme_number(spark, terms))

    def classify(
        self, messages: DataFrame, stop_words: StopWords = ENGLISH_STOP_WORDS
    ) -> DataFrame:
        """Add a ``theme`` column predicted from ``text``. Supports streaming DataFrames."""
        terms = distinct_terms(F.col("text"), stop_words)
        return messages.withColumn("theme", self.theme(messages.sparkSession, terms))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table."""
        themes = pa.array([self.themes], pa.list_(pa.string()))
        row = {
            "themes": themes,
            "features": [self.features],
            "seen": [self.seen],
            "weights": [self.weights.ravel()],
        }
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ThemeModel":
        """Load a saved model."""
        row = spark.read.parquet(path).first()
        weights = np.reshape(row.weights, (len(row.seen) + 1, len(row.themes)))
        return cls(row.themes, row.features, np.array(row.seen, np.int32), weights)


@dataclass(frozen=True)
class ThemeResult:
    """Documents with their predicted themes, and the agreement of those themes with held-out labels.

    ``baseline`` is the agreement obtained by always predicting the majority class.
    """

    documents: DataFrame
    model: ThemeModel
    labelled: int
    agreement: float | None
    baseline: float | None

    @classmethod
    def reported(
        cls,
        documents: DataFrame,
        model: ThemeModel,
        labelled: int | None,
        correct_count: int,
        majority_count: int,
    ) -> "ThemeResult":
        """Build and log a result from the counts of labelled, correctly predicted and majority-class documents."""
        if not labelled:
            logger.info("There are no labelled documents to measure the themes with")
            return cls(documents, model, 0, None, None)
        agreement = correct_count / labelled
        baseline = majority_count / labelled
        logger.info(
            "Themes agree with %.3f of %d labels; the commonest label has %.3f",
            agreement,
            labelled,
            baseline,
        )
        return cls(documents, model, labelled, agreement, baseline)


def with_terms(index: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add the distinct ``terms`` of each document's text, dropping documents that have none."""
    return with_column_once(
        index, "terms", distinct_terms(F.col("text"), stop_words)
    ).filter(size("terms") > 0)


def hashed(terms: Column, num_features: int) -> Column:
    """Hash each term to a feature index from 0 to ``num_features - 1``."""
    return transform(terms, lambda term: pmod(F.hash(term), lit(num_features)))


def log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute model weights from a feature-by-theme count matrix whose last row holds document counts.

    Each feature gets ``smoothing`` pseudocounts, split across the themes in proportion to their size. This
    limits the influence of rare features and avoids a bias towards small themes.
    """
    theme_sizes = counts[:-1].sum(axis=0) + 1
    term_counts = counts[:-1] + smoothing * theme_sizes / theme_sizes.sum()
    doc_counts = counts[-1:] + 0.5
    return np.log(
        np.vstack(
            [term_counts / term_counts.sum(axis=0), doc_counts / doc_counts.sum()]
        )
    )


def incidence_indices(
    feature_lists: pa.Array, seen_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (document, weight row) index arrays. Each document has an entry per seen feature and one for priors."""
    cols = (
        pc.index_in(feature_lists.flatten(), pa.array(seen_features))
        .fill_null(-1)
        .to_numpy()
    )
    rows = np.repeat(
        np.arange(len(feature_lists)),
        feature_lists.value_lengths().fill_null(0).to_numpy(),
    )
    is_seen = cols >= 0
    all_rows = np.arange(len(feature_lists))
    return np.append(rows[is_seen], all_rows), np.append(
        cols[is_seen], np.full_like(all_rows, len(seen_features))
    )


def scatter_add(
    targets: np.ndarray, matrix: np.ndarray, sources: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum the ``sources`` rows of ``matrix`` into the corresponding ``targets`` rows of a new matrix."""
    return np.column_stack(
        [
            np.bincount(targets, col[sources], num_rows)
            for col in np.ascontiguousarray(matrix.T)
        ]
    )
