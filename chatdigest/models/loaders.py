"""Built-in summarisers: a pretrained model and an extractive fallback that needs no weights."""

import logging

from pyspark.sql import SparkSession

from chatdigest.functions.summaries import Summarizer, key_sentences
from chatdigest.models.inference import (
    GenerationSettings,
    Model,
    ModelLoader,
    model_summarizer,
)
from chatdigest.models.tokens import Splitter, subword_splitter, word_pieces

MODEL_SETTING = "spark.chatdigest.model"
DEFAULT_MODEL = "t5-small"
KEY_SENTENCES = "key-sentences"

logger = logging.getLogger(__name__)


def pretrained_loader(name: str = DEFAULT_MODEL, device: str = "cpu") -> ModelLoader:
    """Return a loader for a seq2seq model by name or path. Executors need ``transformers`` and ``torch``."""

    def load_model(settings: GenerationSettings) -> Model:
        try:
            from transformers import AutoModelForSeq2SeqLM, AutoTokenizer
        except ImportError as error:
            raise ImportError(
                f"The model {name} needs transformers and torch on every executor"
            ) from error
        tokenizer = AutoTokenizer.from_pretrained(name)
        model = AutoModelForSeq2SeqLM.from_pretrained(name).to(device)
        encode_kwargs = {
            "padding": True,
            "truncation": True,
            "max_length": settings.max_prompt_tokens,
        }
        gen_kwargs = {
            "min_length": settings.min_tokens,
            "max_length": settings.max_tokens,
            "num_beams": settings.beams,
            "length_penalty": settings.length_penalty,
            "early_stopping": settings.early_stopping,
        }

        def summarize(texts: list[str]) -> list[str]:
            inputs = tokenizer(
                [settings.prompt_prefix + text for text in texts],
                return_tensors="pt",
                **encode_kwargs,
            )
            return tokenizer.batch_decode(
                model.generate(**inputs.to(device), **gen_kwargs),
                skip_special_tokens=True,
            )

        return summarize

    return load_model


def get_summarizer(spark: SparkSession, name: str) -> Summarizer:
    """The extractive summariser for ``key-sentences``; for any other name or path, that pretrained model."""
    return (
        key_sentences
        if name == KEY_SENTENCES
        else model_summarizer(spark, pretrained_loader(name))
    )


def get_splitter(spark: SparkSession, name: str) -> Splitter:
    """Return the token splitter that matches :func:`get_summarizer` for the same name."""
    return word_pieces if name == KEY_SENTENCES else subword_splitter(spark, name)


def resolve_model_name(spark: SparkSession) -> str:
    """Return ``spark.chatdigest.model`` if set, else the default model if it loads, else the extractive fallback."""
    if name := spark.conf.get(MODEL_SETTING, None):
        return name
    try:
        pretrained_loader()(GenerationSettings())
    except (ImportError, OSError) as error:
        logger.warning(
            "Summaries will be extractive, since %s can't be loaded: %s",
            DEFAULT_MODEL,
            error,
        )
        return KEY_SENTENCES
    return DEFAULT_MODEL
