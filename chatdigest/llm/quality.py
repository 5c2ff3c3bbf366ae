"""Quality rules with thresholds calibrated to bound the false rejection rate of good documents.

Each rule has a predefined grid of thresholds, ordered from lenient to strict. In each stratum, the
documents labelled good are the holdout for an exact binomial test of the null hypothesis "all rules at this
level together exceed the allowed rejection rate". Levels are tested in order until one fails (fixed-sequence
testing), with a Bonferroni correction across strata. Certifying a level also certifies every more lenient
level, so each rule then uses the certified level that scores best on the labels.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_prepend,
    bitwise_not,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chatdigest.functions.literals import let, literal
from chatdigest.llm.binomial import binomial_cdf
from chatdigest.llm.columns import WORD_PATTERN, document_key, indices
from chatdigest.operators.joins import having_keys
from chatdigest.sources.scratch import materialize, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LEVELS = 24
MAX_CALIBRATED_STRATA = 500

# Cost of rejecting a good document, relative to keeping a bad one.
_LOSS_WEIGHT = 10


@dataclass(frozen=True)
class Rule:
    """A SQL ratio over the columns of :func:`measure`, with the endpoints of its geometric threshold grid.

    A decreasing grid rejects values above the threshold; an increasing grid rejects values below it.
    """

    name: str
    ratio: str
    lenient: float
    strict: float

    def cutoff(self, level: int) -> float:
        """Return the threshold for a level from 1 to ``LEVELS``. Level 0 means the rule is disabled."""
        return self.lenient * (self.strict / self.lenient) ** (
            (level - 1) / (LEVELS - 1)
        )

    def rejecting_level(self) -> Column:
        """Return the first level that rejects a document, or ``LEVELS + 1`` if none does."""
        value = expr(self.ratio)
        cutoffs = literal(
            [self.cutoff(level) for level in range(1, LEVELS + 1)], "array<double>"
        )
        violated = F.filter(
            cutoffs,
            lambda cutoff: (
                value > cutoff if self.strict < self.lenient else value < cutoff
            ),
        )
        return LEVELS + 1 - F.size(violated)


RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", 0.2, 0.01),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.7, 0.15),
    Rule("few_letters", "try_divide(word_chars - n_letters, word_chars)", 0.7, 0.2),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    Rule("repetition", "try_divide(n_repeat_words, n_words)", 0.5, 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 30.0, 9.0),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.0),
)


@dataclass(frozen=True)
class Calibration:
    """Individually calibrated strata and per-rule levels: first for all other strata pooled, then for ``strata``."""

    strata: list[str]
    levels: list[list[int]]
    rules: Sequence[Rule]


def measure(
    documents: DataFrame, stratum: str = "lang", *passthrough_cols: Column
) -> DataFrame:
    """Compute the ``document`` key, ``stratum``, text statistics and ``base_failed`` flag for each input row.

    Words are delimited by ASCII whitespace, and a null text has none. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by repeated
    trigrams. A text fails the base check if it is too short or consists mostly of repeated trigrams.
    """
    text = coalesce("text", lit(""))

    def count_chars(exclude_pattern: str) -> Column:
        return length(regexp_replace(text, exclude_pattern, ""))

    def build_stats(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("[^#*$%&|<>]+"),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": count_chars(r"[^\p{L}\p{M}]+"),
            "n_capitals": count_chars(r"\P{Lu}+"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stats = let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda ws: let(lines, lambda ls: build_stats(ws, ls)),
    )
    key_cols = document_key().alias("document"), col(stratum).cast("string").alias(
        "stratum"
    )
    stats_df = documents.select(*key_cols, *passthrough_cols, inline(array(stats)))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate(
    stats_df: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    alpha: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> Calibration:
    """Calibrate rule thresholds on all ``labels`` (``doc_id`` and ``quality``, where 1 means good).

    With confidence ``1 - alpha``, in all strata simultaneously, the rules reject at most a fraction ``risk``
    of the good texts that pass the base check. Strata with too few labels to certify a level, those outside the top
    ``MAX_CALIBRATED_STRATA`` by good label count and the null stratum are pooled, so the guarantee applies to the
    pool as a whole; if that test also fails, their rules stay disabled. Null labels are skipped, each document's
    highest label is used, and duplicate texts count once.
    """
    doc_labels_df = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    levels = array(*(rule.rejecting_level() for rule in rules)).alias("levels")
    eligible_df = stats_df.filter(~col("base_failed")).select(
        "document.*", "stratum", levels
    )
    holdout_df = materialize(
        eligible_df.join(doc_labels_df, "doc_id").drop("doc_id").distinct()
    )

    stratum_sizes_df = (
        holdout_df.filter("good AND stratum IS NOT NULL").groupBy("stratum").count()
    )
    largest_strata = (
        stratum_sizes_df.orderBy(desc("count"), "stratum")
        .limit(MAX_CALIBRATED_STRATA)
        .collect()
    )
    strata = [
        name
        for rank, (name, size) in enumerate(largest_strata, 2)
        if size >= math.log(alpha / rank, 1 - risk)
    ]

    # Index 0 represents all rules combined. The result has at most one row per stratum, rule, label and level.
    rule_levels = posexplode(array_prepend("levels", array_min("levels"))).alias(
        "rule", "level"
    )
    grouped = holdout_df.select(
        _stratum_index(strata).alias("group"), "good", rule_levels
    ).groupBy("group", "rule", "good", "level")
    histograms = defaultdict(lambda: [0] * (LEVELS + 2))
    for group, rule, is_good, level, count in grouped.count().collect():
        histograms[group, rule, is_good][level] = count

    selected_levels = []
    for group in range(len(strata) + 1):
        max_level = certified_level(
            histograms[group, 0, True], risk, alpha / (len(strata) + 1)
        )
        rule_counts = [
            (histograms[group, rule, True], histograms[group, rule, False])
            for rule in range(1, len(rules) + 1)
        ]
        selected_levels.append(
            [_select_best_level(good, bad, max_level) for good, bad in rule_counts]
        )
    return Calibration(strata, selected_levels, rules)


def certified_level(
    first_rejection_counts: Sequence[int], risk: float, alpha: float
) -> int:
    """Return the strictest level certified to reject at most ``risk``, given good-text counts by first rejecting level."""
    total = sum(first_rejection_counts)
    cumulative_rejections = list(accumulate(first_rejection_counts))
    level = 0
    while (
        level < LEVELS
        and binomial_cdf(cumulative_rejections[level + 1], total, risk) <= alpha
    ):
        level += 1
    return level


def apply_quality_rules(stats_df: DataFrame, calibration: Calibration) -> DataFrame:
    """Add ``kept`` and ``failed_rules``, the comma-separated names of the rules that reject a document."""
    rule_levels = get(
        literal(calibration.levels, "array<array<int>>"),
        _stratum_index(calibration.strata),
    )
    failures = (
        when(rule.rejecting_level() <= rule_levels[i], rule.name)
        for i, rule in enumerate(calibration.rules)
    )
    evaluated_df = stats_df.withColumn("failed_rules", concat_ws(",", *failures))
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (col("failed_rules") == "")
    )


@stored
def quality_verdicts(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", **options
) -> DataFrame:
    """Run :func:`measure`, :func:`calibrate` (with ``options``) and :func:`apply_quality_rules` in one text scan.

    Returns one row per input row, including rows with null or duplicate IDs. Other columns are ignored.
    """
    stats_df = materialize(measure(documents, stratum))
    return apply_quality_rules(stats_df, calibrate(stats_df, labels, **options))


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", **options
) -> DataFrame:
    """Return the rows that :func:`quality_verdicts` keeps, with all their columns.

    Calibrates on the labelled documents first, then applies the rules as a filter on the scan, so no text is shuffled.
    """
    labelled_df = having_keys(
        documents.select("doc_id", "text", stratum), labels.select("doc_id")
    )
    calibration = calibrate(measure(labelled_df, stratum), labels, **options)
    return (
        apply_quality_rules(
            measure(documents, stratum, struct("*").alias("row")), calibration
        )
        .filter("kept")
        .select("row.*")
    )


def _stratum_index(strata: list[str]) -> Column:
    return coalesce(
        array_position(literal(strata, "array<string>"), col("stratum")), lit(0)
    ).cast("int")


def _select_best_level(
    good_counts: Sequence[int], bad_counts: Sequence[int], max_level: int
) -> int:
    """Return the level with the highest positive gain, or 0. Ties use the middle level, which has the widest margin."""
    gains = list(
        accumulate(
            bad_counts[level] - _LOSS_WEIGHT * good_counts[level]
            for level in range(max_level + 1)
        )
    )
    best_levels = [level for level, gain in enumerate(gains) if gain == max(gains) > 0]
    return best_levels[len(best_levels) // 2] if best_levels else 0


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, in O(n log n) time.

    Candidates are found cheaply by sorting integers with the trigram hash in the high bits and its position in the
    low bits. Only the candidates are then sorted by text, so hash collisions don't affect the count.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def find_duplicates(values: Column, key) -> Column:
        def keep_adjacent_duplicates(sorted_values: Column) -> Column:
            def has_equal_neighbour(value: Column, i: Column) -> Column:
                return (key(value) == key(get(sorted_values, i - 1))) | (
                    key(value) == key(get(sorted_values, i + 1))
                )

            return F.filter(sorted_values, has_equal_neighbour)

        return let(sort_array(values), keep_adjacent_duplicates)

    def find_repeat_starts(position_mask: Column) -> Column:
        packed = transform(
            indices(F.size(words) - 2),
            lambda start: xxhash64(*get_trigram(start))
            .bitwiseOR(position_mask)
            .bitwiseXOR(start),
        )
        candidates = find_duplicates(
            packed, lambda value: value.bitwiseOR(position_mask)
        )
        positions = transform(
            candidates,
            lambda value: bitwise_not(value).bitwiseAND(position_mask).cast("int"),
        )
        trigrams = transform(
            positions,
            lambda i: struct(
                concat_ws(" ", *get_trigram(i)).alias("words"), i.alias("at")
            ),
        )
        return sort_array(find_duplicates(trigrams, lambda value: value["words"])["at"])

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, i: least(start - get(sorted_starts, i - 1), lit(3)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return let(
        let(
            F.pow(2, ceil(log2(F.size(words) + 2))).cast("long") - 1, find_repeat_starts
        ),
        count_covered_words,
    )
