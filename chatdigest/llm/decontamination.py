"""Detect benchmark items in training documents using size-partitioned MinHash containment search.

A short item inside a long document has a very low Jaccard similarity to it, so fixed-length signatures
would miss it. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size, and the search
is tuned for each partition's worst case:

- Each document partition uses bottom-k MinHash signatures, with k proportional to its upper size
  bound and large enough to sample at least one shingle of the smallest item with high probability.
- Each item partition has a minimum number of signature matches for an item to become a candidate:
  the number that its smallest item reaches with high probability in a document that contains it.

Candidates are verified by joining on the actual shingles, so there are no false positives, and even a
document that contains an entire test set is shingled only once more.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from chatdigest.functions.literals import let, literal
from chatdigest.llm.binomial import binomial_cdf
from chatdigest.llm.columns import document_key, indices, exclude_documents
from chatdigest.operators.joins import (
    MAX_BROADCAST_KEYS,
    SALT,
    having_keys,
    salt_join_inputs,
    salted_lookup,
)
from chatdigest.sources.scratch import materialize, stored

# The upper size bounds of adjacent partitions differ by this factor.
_PARTITION_RATIO = 1.25
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@stored
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_percent: int = 75,
    width: int = 5,
    miss_chance: float = 1e-4,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the document-item pairs where the document contains at least ``min_percent`` of the item's shingles.

    Benchmark items have the columns ``item_id`` and ``text``. The output columns are ``document``, ``doc_id``,
    ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``.

    Shingles are ``width`` consecutive words, ignoring case and punctuation. A shorter item forms a single
    shingle and matches any document that contains its words consecutively. Texts that are null or have no
    words never match. The false negative probability is at most ``miss_chance`` at the threshold, and much
    lower for pairs with more overlap. Duplicate rows are reported once, null ids are treated like any other
    id, and extra columns are ignored.
    """
    deduplicated_df = benchmark.select("item_id", "text").distinct()
    items_df = deduplicated_df.select(
        monotonically_increasing_id().alias("item"),
        "item_id",
        _shingles(width).alias("wanted"),
        F.size(_extract_words()).alias("words"),
    )
    items_df = (
        materialize(items_df)
        .withColumn("item_shingles", F.size("wanted"))
        .filter("item_shingles > 0")
    )
    items_df = items_df.withColumn("partition", _size_partition(col("item_shingles")))

    # Safe to collect: there is one row per size partition, and their bounds grow geometrically.
    short_item_lengths = collect_set(when(col("words") < width, col("words")))
    partition_stats = (
        items_df.groupBy("partition")
        .agg(F.min("item_shingles"), F.sum("item_shingles"), short_item_lengths)
        .collect()
    )
    extra_widths = sorted(
        {length for *_, lengths in partition_stats for length in lengths}
    )
    min_overlaps = {
        partition: math.ceil(min_size * min_percent / 100)
        for partition, min_size, *_ in partition_stats
    }
    sample_rate = 1 - miss_chance ** (1 / min(min_overlaps.values(), default=1))
    min_matches = {
        str(partition): min_signature_matches(overlap, sample_rate, miss_chance)
        for partition, overlap in min_overlaps.items()
    }

    texts_df = documents.select(document_key().alias("document"), "text")
    signatures_df = texts_df.select(
        "document", explode(_signature(width, extra_widths, sample_rate)).alias("hash")
    )
    index_df = items_df.select(
        "item",
        literal(min_matches, "map<string, int>")[col("partition").cast("string")].alias(
            "needed"
        ),
        explode(
            transform("wanted", lambda shingle: xxhash64(split(shingle, " ")))
        ).alias("hash"),
    )
    can_broadcast = (
        sum(shingle_count for _, _, shingle_count, _ in partition_stats)
        <= max_broadcast
    )
    if can_broadcast:
        matches_df = signatures_df.join(broadcast(index_df), "hash")
    else:
        signatures_df, index_df = salt_join_inputs(
            signatures_df, index_df, ["hash"], ["document"]
        )
        matches_df = signatures_df.join(index_df, ["hash", SALT])
    match_counts_df = matches_df.groupBy("document", "item", "needed").count()
    candidates_df = materialize(
        match_counts_df.filter("count >= needed").select("document", "item")
    )

    candidate_docs_df = having_keys(
        texts_df.select("*", "document.content"),
        candidates_df.select("document.content"),
        max_broadcast,
    )
    doc_shingles_df = candidate_docs_df.select(
        "document", explode(_shingles(width, extra_widths)).alias("shingle")
    )
    item_shingle = explode("wanted").alias("shingle")
    if can_broadcast:
        doc_shingles_df = doc_shingles_df.join(
            broadcast(items_df.select(item_shingle)), "shingle", "left_semi"
        )
    pair_cols = ["document", "item", "item_id", "item_shingles"]
    item_shingles_df = salted_lookup(
        candidates_df, items_df, ["item"], ["document"]
    ).select(*pair_cols, item_shingle)
    shared_shingles_df = item_shingles_df.join(
        doc_shingles_df.hint("merge"), ["document", "shingle"], "left_semi"
    )
    overlaps_df = shared_shingles_df.groupBy(pair_cols).agg(
        count("*").cast("int").alias("shared_shingles")
    )
    verified_df = overlaps_df.filter(
        col("shared_shingles") * 100.0 >= col("item_shingles") * float(min_percent)
    )
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    result_df = verified_df.select(
        "document",
        "document.doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        containment,
    )
    return result_df.distinct()


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Remove the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, **options).select("document"),
    )


def min_signature_matches(overlap: int, sample_rate: float, miss_chance: float) -> int:
    """Return how many of ``overlap`` shingles appear in a signature with probability at least ``1 - miss_chance``.

    ``sample_rate`` is the fraction of the set included in the signature. The result is at least 1.
    """
    low, high = 1, overlap
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high)
            if binomial_cdf(mid - 1, overlap, sample_rate) <= miss_chance
            else (low, mid - 1)
        )
    return low


def _size_partition(size: Column) -> Column:
    return ceil(log(_PARTITION_RATIO, greatest(size, lit(1))))


def _signature(width: int, extra_widths: Sequence[int], sample_rate: float) -> Column:
    """Return the bottom-k shingle hashes of ``text``, where k is ``sample_rate`` times its size partition's upper bound."""

    def take_bottom_k(hashes: Column) -> Column:
        k = ceil(
            sample_rate * F.pow(lit(_PARTITION_RATIO), _size_partition(F.size(hashes)))
        )
        return F.slice(sort_array(hashes), 1, k.cast("int"))

    return let(_shingles(width, extra_widths, xxhash64), take_bottom_k)


def _extract_words() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)


def _shingles(
    width: int,
    extra_widths: Sequence[int] = (),
    combine=lambda *words: concat_ws(" ", *words),
) -> Column:
    """Return the distinct shingles of ``text`` for ``width`` and each of the smaller ``extra_widths``.

    ``combine`` builds a shingle from its words and must skip nulls.
    """

    def build_ngrams(words: Column, size: int) -> Column:
        starts = indices(
            greatest(F.size(words) - (size - 1), least(F.size(words), lit(1)))
        )
        return transform(
            starts,
            lambda start: combine(
                *(get(words, start + offset) for offset in range(size))
            ),
        )

    def build_shingles(words: Column) -> Column:
        full_ngrams = build_ngrams(words, width)
        return (
            concat(full_ngrams, *(build_ngrams(words, size) for size in extra_widths))
            if extra_widths
            else full_ngrams
        )

    return array_distinct(let(_extract_words(), build_shingles))
