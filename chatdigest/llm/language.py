"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its character n-grams. The filters share their hash functions and
are stored slot by slot, so a slot is a bitmask of languages and the AND of an n-gram's slots gives all
languages that contain it. The predicted language is the one with the most hits in a text, after
correcting for its filter's false-positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chatdigest.functions.literals import literal
from chatdigest.llm.batches import code_points, mix64, split_words, slice_text_batches
from chatdigest.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_NGRAM_LENGTH = 4

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, stored as one language bitmask per slot, with their false-positive rates.

    Languages are sorted by descending amount of training text.
    """

    languages: list[str]
    masks: np.ndarray
    hashes: int
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains."""
        words = split_words(pc.utf8_lower(texts))
        ngrams, word_ids = _hash_ngrams(words.distinct)
        matches = np.bitwise_and.reduce(
            [
                self.masks[slot]
                for slot in _slot_indices(ngrams, self.hashes, len(self.masks))
            ]
        )

        def count_per_text(ngram_word_ids: np.ndarray) -> np.ndarray:
            counts_per_word = np.bincount(ngram_word_ids, minlength=len(words.distinct))
            return np.bincount(words.row, counts_per_word[words.entry], len(texts))

        hits = [
            count_per_text(word_ids[matches[:, bit // 8] & (128 >> bit % 8) > 0])
            for bit in range(len(self.languages))
        ]
        hit_rates = (
            np.transpose(hits) / np.maximum(count_per_text(word_ids), 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def fit_language_filters(
    training_df: DataFrame,
    slots: int = 1 << 21,
    hashes: int = 3,
    min_freq: float = 2e-6,
    max_ratio: float = 3.0,
) -> LanguageFilters:
    """Build the filters from the n-gram counts of all rows with a non-null ``text`` and ``lang``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_freq``, unless another
    language uses it over ``max_ratio`` times as often; quoted foreign words would otherwise put every
    n-gram into every filter. Each filter therefore has at most ``1 / min_freq`` entries. Rows are not
    deduplicated, and a language whose texts contain no letters is skipped.
    """

    def build_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(slots, bool)
        bits[
            np.concatenate(
                _slot_indices(group["gram"].to_numpy().view(np.uint64), hashes, slots)
            )
        ] = True
        return pa.table(
            {"lang": [group["lang"][0].as_py()], "bits": [np.packbits(bits).tobytes()]}
        )

    with scratch_scope(training_df.sparkSession):
        partial_counts = (
            training_df.select("text", "lang")
            .dropna()
            .mapInArrow(_count_ngrams, "lang string, gram long, n long")
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = dict(
            counts.groupBy("lang")
            .agg(F.sum("n"))
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
        relative_freq = col("n") / literal(totals, "map<string, bigint>")[col("lang")]
        frequent_ngrams = counts.withColumn("share", relative_freq).filter(
            col("share") >= min_freq
        )
        with_max_freq = frequent_ngrams.withColumn(
            "highest", F.max("share").over(Window.partitionBy("gram"))
        )
        selected_ngrams = with_max_freq.filter(
            col("share") * max_ratio >= col("highest")
        ).select("lang", "gram")
        filters = dict(
            selected_ngrams.groupBy("lang")
            .applyInArrow(build_filter, "lang string, bits binary")
            .collect()
        )

    languages = sorted(totals, key=lambda language: (-totals[language], language))
    masks = np.zeros((slots, (len(languages) + 7) // 8), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for bit, language in enumerate(languages):
        if language in filters:
            bits = np.unpackbits(
                np.frombuffer(filters[language], np.uint8), count=slots
            )
            masks[:, bit // 8] |= bits * np.uint8(128 >> bit % 8)
            fill_ratios[bit] = bits.mean()
    return LanguageFilters(languages, masks, hashes, fill_ratios**hashes)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each row's whole ``text``, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the estimated fraction of the text's n-grams that the language contains. Ties go to the
    language with more training text. A text that is null or has no letters gets ``und`` and 0, as does
    every text if the model has no languages. Other columns are ignored.
    """
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(vars(filters))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageFilters(**broadcast_filters.value)
        labels = pa.array(model.languages or [UNDETERMINED])
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            scores = (
                model.shares(batch["text"])
                if model.languages
                else np.zeros((batch.num_rows, 1))
            )
            has_letters = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(
                False
            )
            predictions = pc.if_else(
                has_letters, labels.take(scores.argmax(axis=1)), UNDETERMINED
            )
            best_scores = pc.if_else(has_letters, scores.max(axis=1), 0.0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": predictions,
                    "score": best_scores,
                }
            )

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(
        predict,
        StructType([texts.schema[0]]).add("lang_pred", "string").add("score", "double"),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        for language in batch["lang"].unique():
            words = split_words(
                pc.utf8_lower(batch["text"].filter(pc.equal(batch["lang"], language)))
            )
            ngrams, word_ids = _hash_ngrams(words.distinct)
            occurrences = np.bincount(words.entry, minlength=len(words.distinct))[
                word_ids
            ]
            grouped = pa.table(
                {"gram": ngrams.view(np.int64), "n": occurrences}
            ).group_by("gram", use_threads=False)
            counts = grouped.aggregate([("n", "sum")])
            labels = pa.repeat(language.as_py(), counts.num_rows)
            yield from pa.table(
                {"lang": labels, "gram": counts["gram"], "n": counts["n_sum"]}
            ).to_batches()


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of each 2- to 4-gram in the words' letter runs, including run boundaries."""
    space = np.uint32(ord(" "))
    codes = np.concatenate([[space], code_points(words, " "), [space]])
    char_word_ids = np.cumsum(codes == space, dtype=np.int32) - 1
    letter_lookup = np.bincount(codes) > 0
    letter_lookup[letter_lookup] = [
        category(chr(code))[0] in "LM" for code in np.flatnonzero(letter_lookup)
    ]
    is_letter = letter_lookup[codes]
    symbols = (codes * is_letter).astype(np.uint64)

    ngrams, word_ids, hashed = [], [], symbols
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        hashed = mix64(hashed[:-1] + np.uint64(1)) ^ symbols[length - 1 :]
        interior_masks = [
            is_letter[offset : offset + len(hashed)] for offset in range(1, length - 1)
        ]
        is_valid = (
            np.logical_and.reduce(interior_masks)
            if interior_masks
            else is_letter[:-1] | is_letter[1:]
        )
        ngrams.append(hashed[is_valid])
        word_ids.append(char_word_ids[: len(hashed)][is_valid])
    return np.concatenate(ngrams), np.concatenate(word_ids)


def _slot_indices(ngrams: np.ndarray, hashes: int, slots: int) -> list[np.ndarray]:
    """Return each n-gram's slot index for each hash function, using double hashing."""
    base_hash, step = mix64(ngrams).view(np.uint32).reshape(-1, 2).T
    return [(base_hash + np.uint32(i) * step) % np.uint32(slots) for i in range(hashes)]
