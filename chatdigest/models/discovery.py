"""Discover themes without labels by fitting a mixture of term distributions.

On short texts such as chat messages, this separates themes better than k-means and needs fewer scans.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode

from chatdigest.functions.text import ENGLISH_STOP_WORDS, StopWords
from chatdigest.models.themes import (
    ThemeModel,
    ThemeResult,
    hashed,
    incidence_indices,
    log_probabilities,
    scatter_add,
    with_terms,
)
from chatdigest.operators.rows import concat_in_order, top_per_group
from chatdigest.sources.scratch import materialize

logger = logging.getLogger(__name__)


def discover_themes(
    index: DataFrame,
    labels: DataFrame,
    clusters: int = 8,
    num_keywords: int = 5,
    stop_words: StopWords = ENGLISH_STOP_WORDS,
) -> ThemeResult:
    """Assign a ``cluster`` and its ``keywords`` to every text that has terms.

    Labels are used only for evaluation: agreement is cluster purity, the fraction of labelled documents
    that have their cluster's most common label.
    """
    documents = materialize(with_terms(index, stop_words).select("doc_seq", "terms"))
    model = fit_mixture(documents, clusters)
    clustered = materialize(
        documents.withColumn(
            "cluster", model.theme_number(index.sparkSession, col("terms"))
        )
    )
    # Safe to broadcast: one row per cluster.
    keywords = broadcast(materialize(_cluster_keywords(clustered, num_keywords)))
    assignments = clustered.join(keywords, "cluster", "left").select(
        "doc_seq", "cluster", "keywords"
    )
    return ThemeResult.reported(assignments, model, *_label_counts(clustered, labels))


def fit_mixture(
    documents: DataFrame,
    clusters: int = 8,
    features: int = 1 << 15,
    restarts: int = 4,
    tolerance: float = 0.02,
    max_iterations: int = 100,
    smoothing: float = 40.0,
    seed: int = 0,
) -> ThemeModel:
    """Fit a mixture model by expectation maximisation to rows of distinct ``terms``, hashed into ``features`` buckets.

    Each iteration is one scan, in which each task sums expected counts for all random restarts at once. Once
    log-likelihood gains start to shrink, only the best restart continues. Training stops when an iteration
    adds at most ``tolerance`` of the cumulative gain, or with a warning at ``max_iterations``.
    """
    hashed_docs = materialize(
        documents.select(hashed(col("terms"), features).alias("features"))
    )
    # Collects at most one row per feature to the driver, here and in every iteration.
    counts = (
        hashed_docs.selectExpr("explode(features) AS feature")
        .groupBy("feature")
        .count()
        .toArrow()
        .sort_by("feature")
    )
    feature_ids = counts["feature"].to_numpy()
    frequencies = np.append(counts["count"].to_numpy(), 1)[:, None]

    noise = np.random.default_rng(seed).lognormal(
        sigma=0.3, size=(restarts, len(frequencies), clusters)
    )
    candidates, history = list(frequencies * noise), []
    for _ in range(max_iterations):
        weights = np.hstack(
            [log_probabilities(expected, smoothing) for expected in candidates]
        )
        expected, log_likelihoods = _expected_counts(
            hashed_docs, feature_ids, weights, len(candidates)
        )
        candidates = np.split(expected, len(candidates), axis=1)
        best = candidates[log_likelihoods.argmax()]
        history.append(log_likelihoods.max())
        # Ignore the first iteration's gain, which only reflects removing the initialisation noise.
        gains = np.diff(history[1:])
        if len(gains) > 1 and gains[-1] <= tolerance * abs(gains.sum()):
            break
        if len(gains) > 1 and gains[-1] < gains[-2]:
            candidates = [best]
    else:
        logger.warning("The themes were still changing after %d passes", max_iterations)
    return ThemeModel(
        [str(i) for i in range(clusters)],
        features,
        feature_ids,
        log_probabilities(best, smoothing),
    )


def _expected_counts(
    hashed_docs: DataFrame, feature_ids: np.ndarray, weights: np.ndarray, restarts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step: return expected feature and document counts per theme, and the log-likelihood per restart."""
    weights_broadcast = hashed_docs.sparkSession.sparkContext.broadcast(weights)
    num_rows, num_cols = weights.shape
    names = [f"theme{i}" for i in range(num_cols)]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last row holds each restart's log-likelihood.
        sums = np.zeros((num_rows + 1, num_cols))
        for batch in batches:
            rows, columns = incidence_indices(batch.column(0), feature_ids)
            scores = scatter_add(
                rows, weights_broadcast.value, columns, len(batch)
            ).reshape(len(batch), restarts, -1)
            log_likelihoods = np.logaddexp.reduce(scores, axis=2, keepdims=True)
            sums[:-1] += scatter_add(
                columns,
                np.exp(scores - log_likelihoods).reshape(-1, num_cols),
                rows,
                num_rows,
            )
            sums[-1, :restarts] += log_likelihoods.sum(axis=(0, 2))
        yield pa.record_batch(
            [np.arange(num_rows + 1), *np.ascontiguousarray(sums.T)],
            names=["row", *names],
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in names)])
    totals = (
        hashed_docs.mapInArrow(compute_partial_sums, schema).groupBy("row").sum(*names)
    )
    sums = np.array(
        [
            column.to_numpy()
            for column in totals.toArrow().sort_by("row").drop_columns("row")
        ]
    ).T
    weights_broadcast.destroy()
    return sums[:-1], sums[-1, :restarts]


def _cluster_keywords(clustered: DataFrame, num_keywords: int) -> DataFrame:
    """Return each cluster's ``keywords``: terms that are frequent in it and rare in other clusters."""
    counts = (
        clustered.select("cluster", explode("terms").alias("term"))
        .groupBy("cluster", "term")
        .count()
    )
    cluster_share = col("count") / F.sum("count").over(Window.partitionBy("term"))
    scored = counts.withColumn("score", col("count") * cluster_share**2)
    top_terms = top_per_group(
        scored, ["cluster"], [desc("score"), "term"], num_keywords
    )
    return top_terms.groupBy("cluster").agg(
        concat_in_order("term", ["rank"], " ").alias("keywords")
    )


def _label_counts(
    clustered: DataFrame, labels: DataFrame
) -> tuple[int | None, int, int]:
    """Count documents with any label, with their cluster's most common label, and with the most common overall."""
    contingency = materialize(
        clustered.join(labels, "doc_seq").groupBy("cluster", "theme").count()
    )
    (correct_count,) = (
        contingency.groupBy("cluster")
        .agg(F.max("count").alias("right"))
        .agg(F.sum("right"))
        .first()
    )
    per_label = contingency.groupBy("theme").agg(F.sum("count").alias("size"))
    labelled_count, majority_count = per_label.agg(F.sum("size"), F.max("size")).first()
    return labelled_count, correct_count, majority_count
