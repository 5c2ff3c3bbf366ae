"""Evaluate a summariser against the stored summaries with ROUGE."""

import logging
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, pandas_udf

from chatdigest.functions.summaries import Summarizer, lead_summary
from chatdigest.functions.text import tokens
from chatdigest.operators.enrich import summarize
from chatdigest.operators.rows import with_column_once
from chatdigest.sources.scratch import materialize

SCORES = ("rouge_1", "rouge_2", "rouge_l")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Per-document scores and the mean of each metric, ignoring nulls."""

    documents: DataFrame
    means: dict[str, float | None]


def evaluate_summarizer(
    index: DataFrame, summarizer: Summarizer = lead_summary
) -> Evaluation:
    """Summarise every document that has text and a stored summary, and score against the stored summary."""
    eligible = index.where((col("text") != "") & col("summary").isNotNull())
    summarized = summarize(eligible, summarizer=summarizer, name="candidate")
    tokenized = with_column_once(summarized, "offered", tokens(col("candidate")))
    scored = tokenized.select(
        "doc_seq", rouge(col("offered"), tokens(col("summary"))).alias("scores")
    )
    documents = materialize(scored.select("doc_seq", "scores.*"))
    means = documents.agg(*(avg(name).alias(name) for name in SCORES)).first().asDict()
    logger.info("Mean scores against the stored summaries: %s", means)
    return Evaluation(documents, means)


def rouge(candidate: Column, reference: Column) -> Column:
    """Compute the ROUGE-1, ROUGE-2 and ROUGE-L F1 scores of two token arrays.

    A score is null when both arrays are too short to contain the n-grams it counts.
    """
    metric_names = list(SCORES)

    def compute_lcs_length(left: list[str], right: list[str]) -> int:
        # Bit-parallel LCS: one integer encodes a row of the DP table, with zero bits where the length increases.
        position_masks = defaultdict(int)
        full_mask = (1 << len(left)) - 1
        for position, token in enumerate(left):
            position_masks[token] |= 1 << position
        row = full_mask
        for token in right:
            matches = row & position_masks[token]
            row = (row + matches | row - matches) & full_mask
        return len(left) - row.bit_count()

    def score_pair(left: list[str], right: list[str]) -> list[float | None]:
        ngram_counters = [
            (Counter(left), Counter(right)),
            (Counter(pairwise(left)), Counter(pairwise(right))),
        ]
        counts = [((a & b).total(), a.total() + b.total()) for a, b in ngram_counters]
        counts.append((compute_lcs_length(left, right), len(left) + len(right)))
        return [2 * overlap / total if total else None for overlap, total in counts]

    @pandas_udf(", ".join(f"{name} double" for name in metric_names))
    def score_batch(candidates: pd.Series, references: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(score_pair, candidates, references),
            columns=metric_names,
            dtype="float64",
        )

    return score_batch(candidate, reference)
