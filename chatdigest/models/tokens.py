"""Tokenization helpers for measuring texts and truncating them to fit a model's prompt."""

import os
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pandas_udf, regexp_extract_all

# Maps a text column to arrays with one substring per token. Concatenating them restores the original text.
Splitter = Callable[[Column], Column]


def word_pieces(text: Column) -> Column:
    """Split text into word-level tokens, preserving the surrounding whitespace."""
    return regexp_extract_all(text, lit(r"\s*+\S+\s*"), 0)


def subword_splitter(spark: SparkSession, model: str) -> Splitter:
    """Build a splitter for a pretrained model, given its name or directory. Requires the ``tokenizers`` package."""
    try:
        from tokenizers import Tokenizer
    except ImportError as error:
        raise ImportError(
            f"Counting the tokens of {model} needs the tokenizers package"
        ) from error
    config_path = os.path.join(model, "tokenizer.json")
    tokenizer = (
        Tokenizer.from_file(config_path)
        if os.path.exists(config_path)
        else Tokenizer.from_pretrained(model)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Safe to broadcast: the tokenizer's size is bounded by the model's vocabulary.
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def tokenize(text: str) -> list[str]:
        offsets = broadcast_tokenizer.value.encode(
            text, add_special_tokens=False
        ).offsets
        boundaries = [0, *(start for start, _ in offsets[1:]), len(text)]
        return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]

    @pandas_udf("array<string>")
    def tokenize_batch(texts: pd.Series) -> pd.Series:
        return texts.map(tokenize, na_action="ignore")

    return tokenize_batch
