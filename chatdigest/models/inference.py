"""Run a user-supplied summarisation model on the executors."""

import sys
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

from chatdigest.functions.summaries import (
    MAX_PROMPT_TOKENS,
    MAX_SUMMARY_TOKENS,
    MIN_SUMMARY_TOKENS,
    PROMPT_PREFIX,
    Summarizer,
)

# Pickle the settings class by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class GenerationSettings:
    """Prompt and beam search settings for text generation."""

    prompt_prefix: str = PROMPT_PREFIX
    max_prompt_tokens: int = MAX_PROMPT_TOKENS
    min_tokens: int = MIN_SUMMARY_TOKENS
    max_tokens: int = MAX_SUMMARY_TOKENS
    beams: int = 4
    length_penalty: float = 2.0
    early_stopping: bool = True


# A model returns one summary per text. Its loader runs on the executors, so the driver never ships the weights.
Model = Callable[[list[str]], list[str]]
ModelLoader = Callable[[GenerationSettings], Model]


def model_summarizer(
    spark: SparkSession,
    load_model: ModelLoader,
    settings: GenerationSettings = GenerationSettings(),
    batch_size: int = 32,
) -> Summarizer:
    """Return a summariser that runs model inference in batches of ``batch_size`` texts.

    Each Python worker loads the model lazily and caches it across tasks and micro-batches.
    Null and empty texts are skipped. The rest are deduplicated within each Arrow batch
    and sorted by length to reduce padding.
    """
    # A worker keeps its copy of a broadcast value while its tasks use it, so the value can cache the model.
    worker_state = spark.sparkContext.broadcast({})

    @pandas_udf("string")
    def summarize_texts(texts: pd.Series) -> pd.Series:
        distinct_texts = sorted(
            dict.fromkeys(text for text in texts.dropna() if text), key=len
        )
        state = worker_state.value
        if distinct_texts and "model" not in state:
            state["model"] = load_model(settings)
        summaries = {}
        for start in range(0, len(distinct_texts), batch_size):
            batch = distinct_texts[start : start + batch_size]
            summaries.update(zip(batch, state["model"](batch), strict=True))
        return pd.Series([summaries.get(text) for text in texts], dtype=object)

    return summarize_texts
