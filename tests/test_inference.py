"""Tests for model inference, using synthetic texts and stub models. No real weights are loaded."""

import json
import os
import sys
from collections import Counter
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import (
    explode,
    lit,
    raise_error,
    replace,
    size,
    split,
    upper,
    when,
)

from chatdigest.functions.summaries import key_sentences
from chatdigest.models import loaders
from chatdigest.models.condense import conversation_summaries
from chatdigest.models.inference import GenerationSettings, model_summarizer
from chatdigest.operators.enrich import summarize
from chatdigest.plans import models, sql
from chatdigest.plans.summaries import INDEXED_TOPIC_SQL
from tests import naive
from tests.support import (
    NOON,
    assert_results_equal,
    evaluate,
    make_df,
    message,
    sorted_rows,
    run_sql,
)


def test_model_loads_once_per_worker_and_skips_null_and_empty_texts(spark, tmp_path):
    log_path = tmp_path / "journal"

    def log_call(**entry):
        with open(log_path, "a") as log_file:
            log_file.write(json.dumps(entry) + "\n")

    def load_model(settings):
        log_call(worker=os.getpid(), settings=vars(settings))
        return lambda texts: log_call(texts=texts) or [text.upper() for text in texts]

    texts = [None, "", " ", "one", "one", "three", "seventeen"]
    texts_df = spark.range(40, numPartitions=40).select(
        explode(lit(texts)).alias("text")
    )
    result = summarize(
        texts_df, summarizer=model_summarizer(spark, load_model, batch_size=3)
    )
    assert Counter(sorted_rows(result)) == Counter(
        [(text, text.upper() if text else "No text") for text in texts] * 40
    )

    entries = [json.loads(line) for line in log_path.read_text().splitlines()]
    model_loads = [entry for entry in entries if "worker" in entry]
    assert len(model_loads) == len({entry["worker"] for entry in model_loads})
    expected = {
        "min_tokens": 10,
        "max_tokens": 150,
        "beams": 4,
        "length_penalty": 2.0,
        "early_stopping": True,
    }
    assert expected.items() <= model_loads[0]["settings"].items()
    assert {tuple(entry["texts"]) for entry in entries if "texts" in entry} == {
        (" ", "one", "three"),
        ("seventeen",),
    }


def test_job_fails_when_model_returns_too_few_outputs(spark):
    summarizer = model_summarizer(spark, lambda settings: lambda texts: texts[1:])
    with pytest.raises(PythonException, match="shorter"):
        summarize(
            make_df(spark, "chat_messages", [message()]), summarizer=summarizer
        ).collect()


def test_pretrained_loader_forwards_prompts_and_settings(monkeypatch):
    mock_transformers = MagicMock()
    monkeypatch.setitem(sys.modules, "transformers", mock_transformers)
    tokenizer = mock_transformers.AutoTokenizer.from_pretrained.return_value
    tokenizer.return_value.to.return_value = {
        "input_ids": "ids",
        "attention_mask": "mask",
    }
    tokenizer.batch_decode.return_value = ["short"]

    assert loaders.pretrained_loader()(GenerationSettings())(["long"]) == ["short"]
    tokenizer_kwargs = {
        "return_tensors": "pt",
        "padding": True,
        "truncation": True,
        "max_length": 512,
    }
    tokenizer.assert_called_once_with(["summarize: long"], **tokenizer_kwargs)
    generate = (
        mock_transformers.AutoModelForSeq2SeqLM.from_pretrained.return_value.to.return_value.generate
    )
    generate_kwargs = {
        "min_length": 10,
        "max_length": 150,
        "num_beams": 4,
        "length_penalty": 2.0,
        "early_stopping": True,
    }
    generate.assert_called_once_with(
        input_ids="ids", attention_mask="mask", **generate_kwargs
    )
    tokenizer.batch_decode.assert_called_once_with(
        generate.return_value, skip_special_tokens=True
    )


def test_pretrained_loader_reports_missing_transformers(monkeypatch):
    monkeypatch.setitem(sys.modules, "transformers", None)
    with pytest.raises(ImportError, match="needs transformers"):
        loaders.pretrained_loader()(GenerationSettings())


def test_defaults_to_pretrained_model_and_falls_back_on_load_failure(
    spark, monkeypatch
):
    mock_transformers = MagicMock()
    monkeypatch.setitem(sys.modules, "transformers", mock_transformers)
    assert loaders.resolve_model_name(spark) == "t5-small"
    mock_transformers.AutoModelForSeq2SeqLM.from_pretrained.side_effect = OSError(
        "no weights"
    )
    assert loaders.resolve_model_name(spark) == "key-sentences"


def test_extractive_summarizer_selects_central_sentence_regardless_of_position(spark):
    texts = [
        "Good morning all. Is the build red? The disk filled. Full disk broke build again.",
        "  ",
        "Hi",
    ]
    assert evaluate(spark, lambda text: key_sentences(text, 3, 4), texts) == [
        "Full disk broke build",
        "",
        "Hi",
    ]


def test_conversation_summary_includes_null_id_and_edited_messages(spark):
    rows = [
        message(None, "keyless"),
        message(1, "first"),
        message(1, "first"),
        message(1, "reworded"),
    ]
    summaries_df = conversation_summaries(make_df(spark, "chat_messages", rows), upper)
    assert sorted_rows(summaries_df, "messages", "summary") == [
        (3, "KEYLESS FIRST REWORDED")
    ]


def test_hierarchical_summary_covers_all_words_in_order_within_token_limit(
    spark, as_if_large
):
    def join_words(text):
        """Join all input words into a lossless one-word summary, failing if the prompt is too long."""
        within_limit = size(split(text, " ")) <= 4
        return when(within_limit, replace(text, lit(" "), lit("+"))).otherwise(
            raise_error("prompt too long")
        )

    long_text = " ".join(f"w{n}" for n in range(2, 19))
    rows = [
        message(3, "w19", timestamp=NOON + 1800.0),
        message(2, long_text),
        message(2, long_text),
        message(1, "w0\nw1"),
        message(4, "alone", timestamp=NOON + 3601.0),
        *(message(5, text) for text in (None, " ")),
        message(6, timestamp=None),
    ]
    summaries_df = conversation_summaries(
        make_df(spark, "chat_messages", rows),
        join_words,
        input_tokens=4,
        summary_tokens=2,
    )
    assert sorted_rows(summaries_df) == [
        (-1001, NOON, NOON + 1800, 3, 20, 4, "+".join(f"w{n}" for n in range(20))),
        (-1001, NOON + 3601, NOON + 3601, 1, 1, 1, "alone"),
    ]


def test_chunk_size_is_measured_with_pretrained_tokenizer(spark, work):
    tokenizers = pytest.importorskip("tokenizers")
    # Build a byte-level tokenizer that emits one token per byte.
    alphabet = tokenizers.pre_tokenizers.ByteLevel.alphabet()
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({byte: n for n, byte in enumerate(alphabet)}, [])
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(f"{work}/tokenizer.json")

    splitter = loaders.get_splitter(spark, work)
    assert evaluate(spark, splitter, ["a é", None]) == [["a", " ", "", "é"], None]
    messages_df = make_df(spark, "chat_messages", [message(text="abcdéfg")])
    summaries_df = conversation_summaries(
        messages_df, upper, splitter, input_tokens=4, summary_tokens=2
    )
    assert sorted_rows(summaries_df, "tokens", "passes", "summary") == [
        (8, 2, "ABCD ÉFG")
    ]


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_conversation_summaries_account_for_every_message(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = models.abstractive_conversation_summaries(spark, data_dir)
    non_empty_sql = f"(SELECT *, len({sql.words('text')}) AS words FROM chat_messages WHERE {sql.USABLE_EPOCH} AND words > 0)"
    columns = 'id_chat, id_message, sender, floor("timestamp"), text, words'
    deduplicated_sql = (
        f"(SELECT DISTINCT {columns} FROM {non_empty_sql} WHERE id_chat IS NOT NULL)"
    )
    expected = run_sql(
        data_dir,
        f"SELECT id_chat, count(*), sum(words)::BIGINT FROM {deduplicated_sql} GROUP BY id_chat",
    )
    assert sorted_rows(
        result.groupBy("id_chat").sum("messages", "tokens")
    ) == sorted_rows(expected)
    assert all(
        summary and len(summary.split(" ")) <= 150
        for (summary,) in sorted_rows(result, "summary")
    )


def test_abstractive_stream_matches_main_job_except_for_summaries(spark, awkward_dir):
    result = models.abstractive_summary_stream(spark, awkward_dir).toArrow()
    summary_cols = ["summary", "summary_length"]
    assert_results_equal(
        result.drop_columns([*summary_cols, "model"]),
        run_sql(awkward_dir, INDEXED_TOPIC_SQL).drop_columns(summary_cols),
    )
    for text, summary, model_name in sorted_rows(result, "text", "summary", "model"):
        assert (summary, model_name) == (
            naive.key_sentences(text) if text else "No text",
            "key-sentences",
        )
