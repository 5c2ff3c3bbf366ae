"""Filter URLs with allow and block rules, falling back to gradient-boosted trees when no rule matches."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    log1p,
    lower,
    regexp_count,
    regexp_extract,
    split,
    substring_index,
    translate,
    when,
    xxhash64,
)

from chatdigest.functions.literals import literal
from chatdigest.llm.columns import entropy
from chatdigest.operators.joins import salted_lookup
from chatdigest.sources.scratch import materialize, stored

ALLOW, BLOCK = "allow", "block"

# Words that are typical of the host names of gambling, drug, loan and adult spam.
SPAM_WORDS = tuple(
    "casino poker bets betting lottery pills viagra cialis payday porn xxx escort".split()
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SUFFIXES = ("host_suffix", "path_suffix")

# Pseudo-count for smoothing each suffix's block rate towards 0.5.
_PRIOR_URLS = 20

# Require large leaves so that the trees can't overfit to individual URLs.
_MIN_LEAF_PARAMS = {"minInstancesPerNode": 10, "minWeightFractionPerNode": 0.03}


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the longest matching ``rule`` with its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty for a null URL or one
    without ``://``. Ties go to the first rule; ``rule`` and ``verdict`` are null if no rule matches.
    """
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    url_parts = {
        "host": translate(
            regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
        ),
        "path": regexp_extract(url, _HOST_AND_PATH, 2),
    }

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(is_match, array(lit(rule.host + rule.path), lit(rule.verdict)))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    longest_match = coalesce(
        *map(match_rule, sorted_rules), lit(None).cast("array<string>")
    )
    return pages.withColumns(url_parts).withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def label_by_spam_words(
    pages: DataFrame, words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Label URLs whose host contains one of ``words`` as blocked, for training when no manual labels exist."""
    host_words = split("host", "[^a-z]+")
    matched = apply_rules(pages.select("url"), []).filter(
        arrays_overlap(host_words, literal(words, "array<string>"))
    )
    return matched.select("url", lit(BLOCK).alias("verdict"))


def lexical_features() -> dict[str, Column]:
    """Return the model's feature expressions over ``url``, ``host`` and ``path``, excluding suffix statistics."""
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "host_entropy": entropy(host),
        "path_entropy": entropy(path),
        "parameters": count_matches(query, "[^&;]+"),
        "query_length": length(query),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


@stored
def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    examples: DataFrame | None = None,
    block_above: float = 0.8,
    max_training_rows: int = 200_000,
    trees: int = 20,
    depth: int = 4,
) -> DataFrame:
    """Return ``page_id``, the :func:`apply_rules` columns and the model's ``block_score`` for each input row.

    A URL that matches no rule is blocked if its score exceeds ``block_above``. The model is trained on
    rule-matched URLs and any ``examples`` (``url``, ``verdict``). Example labels take precedence over rule labels,
    and conflicting examples resolve to blocked. Suffix statistics cover all distinct labelled URLs;
    training uses at most ``max_training_rows`` of them, with half reserved for examples.
    Unless both classes are present, training is skipped and every score is 0. A null URL is scored as
    an empty one, duplicate rows get identical results, and other columns are ignored.
    """
    featurized = materialize(
        _with_lexical_features(apply_rules(pages.select("page_id", "url"), rules))
    )
    labelled = materialize(_label_urls(featurized, examples))
    suffix_stats = {
        suffix: materialize(_suffix_statistics(labelled, suffix))
        for suffix in _SUFFIXES
    }
    sample = _training_sample(labelled, max_training_rows)
    training = materialize(
        _with_feature_vector(sample, suffix_stats).select("url_hash", "vector", "label")
    )
    if training.agg(F.min("label") < F.max("label")).first()[0]:
        # Sort the bounded sample in a single partition so that the model doesn't depend on input partitioning.
        ordered = training.coalesce(1).sortWithinPartitions("url_hash", "label")
        classifier = GBTClassifier(
            featuresCol="vector",
            maxIter=trees,
            maxDepth=depth,
            seed=1,
            **_MIN_LEAF_PARAMS,
        )
        scored = classifier.fit(ordered).transform(
            _with_feature_vector(featurized, suffix_stats)
        )
        scored = scored.withColumn(
            "block_score", vector_to_array(col("probability"))[1]
        )
    else:
        scored = featurized.withColumn("block_score", lit(0.0))
    verdict = coalesce(
        "verdict", when(col("block_score") > block_above, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score"
    )


def _with_lexical_features(parsed: DataFrame) -> DataFrame:
    feature_columns = {
        "url_hash": xxhash64("url"),
        "host_suffix": substring_index("host", ".", -1),
        "path_suffix": lower(regexp_extract("path", r"\.(\w{1,8})\z", 1)),
        "features": array(
            *(value.cast("double") for value in lexical_features().values())
        ),
    }
    return parsed.withColumns(feature_columns).drop("url")


def _label_urls(featurized: DataFrame, examples: DataFrame | None) -> DataFrame:
    """Return each distinct labelled URL with its ``label`` (1 = blocked) and whether it came from an ``example``."""
    url_columns = ["url_hash", *_SUFFIXES, "features"]
    blocked = (col("verdict") == BLOCK).cast("double")
    candidates = featurized.select(
        *url_columns, blocked.alias("ruled"), lit(None).cast("double").alias("given")
    )
    if examples is not None:
        parsed = _with_lexical_features(
            apply_rules(examples.select("url", blocked.alias("given")), [])
        )
        candidates = candidates.unionByName(
            parsed.select(*url_columns, "given"), allowMissingColumns=True
        )
    label = coalesce(F.max("given"), F.max("ruled"))
    is_example = count("given") > 0
    labelled = candidates.dropna(how="all", subset=["ruled", "given"])
    return labelled.groupBy(url_columns).agg(
        label.alias("label"), is_example.alias("example")
    )


def _training_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample examples and rule-labelled URLs separately by lowest hash, giving unused quota to the other group.

    Rules label a fraction of the entire crawl, so an unstratified sample would contain hardly any examples.
    """
    is_example = col("example")
    example_count, rule_label_count = labelled.agg(
        count_if(is_example), count_if(~is_example)
    ).first()
    example_quota = min(example_count, max(max_rows // 2, max_rows - rule_label_count))

    def sample_by_hash(condition: Column, limit: int) -> DataFrame:
        return labelled.filter(condition).orderBy("url_hash", "label").limit(limit)

    return sample_by_hash(is_example, example_quota).union(
        sample_by_hash(~is_example, max_rows - example_quota)
    )


def _suffix_statistics(labelled: DataFrame, suffix: str) -> DataFrame:
    """Compute each suffix's log frequency and smoothed block rate over the labelled URLs."""
    block_rate = (F.sum("label") + _PRIOR_URLS / 2) / (count("*") + _PRIOR_URLS)
    return labelled.groupBy(suffix).agg(
        array(log1p(count("*")), block_rate).alias(f"{suffix}_statistics")
    )


def _with_feature_vector(
    urls: DataFrame, suffix_stats: dict[str, DataFrame]
) -> DataFrame:
    salt_columns = [name for name in ("page_id", "url_hash") if name in urls.columns]
    for suffix, lookup in suffix_stats.items():
        urls = salted_lookup(urls, lookup, [suffix], salt_columns)
    default_stats = array(lit(0.0), lit(0.5))
    suffix_features = (
        coalesce(f"{suffix}_statistics", default_stats) for suffix in suffix_stats
    )
    return urls.withColumn(
        "vector", array_to_vector(concat("features", *suffix_features))
    )
