"""Pack documents into training sequences with little padding.

Only a histogram of piece lengths is collected to the driver. The plan built from it maps the ranks within each
size to sequences, and each piece is then assigned by its rank.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from chatdigest.functions.literals import literal
from chatdigest.llm.batches import step_function
from chatdigest.llm.packing_plan import Plan, Planner
from chatdigest.llm.token_ids import tokenize_into_pieces
from chatdigest.operators.joins import having_keys, lacking_keys
from chatdigest.operators.ordered import with_sorted_row_number
from chatdigest.sources.scratch import materialize, stored

_ID_BYTES = 4


@stored
def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int,
    end_id: int,
    max_padding: float = 0.02,
    content: Column | str = "ids",
    **planning: int,
) -> DataFrame:
    """Tokenize with :func:`~chatdigest.llm.token_ids.tokenize_into_pieces` and pack as in :func:`pack_pieces`.

    Pieces aren't split as long as the plan's padding fraction is at most ``max_padding``. That limit can't be met when
    too many pieces have a length with no complementary length, as with a large group of duplicates. Pieces of those
    lengths are then split, and only their documents are re-tokenized. ``content`` selects what to keep of a piece's
    ``ids``, such as a checksum. Null text is treated as empty, duplicate rows are all packed, rows with a null id are
    never split further, empty input gives empty output, and other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    columns = ["doc_id", "start", "length", content, "doc_tokens"]
    planner = Planner(window, **planning)
    numbered, histogram = _numbered(
        tokenize_into_pieces(texts, tokenizer_path, window, end_id).select(columns),
        window,
    )
    plan = planner.plan(histogram)
    if splits := planner.cuts(histogram, plan, max_padding):
        pieces = numbered.select("row.*")
        docs_to_split = pieces.filter(col("length").isin(list(splits))).select("doc_id")
        parts = _cut(
            tokenize_into_pieces(
                having_keys(texts, docs_to_split), tokenizer_path, window, end_id
            ),
            splits,
        )
        numbered, histogram = _numbered(
            lacking_keys(pieces, docs_to_split).unionByName(parts.select(columns)),
            window,
        )
        plan = planner.plan(histogram)
    return _assign_sequence_offsets(numbered, plan)


@stored
def pack_pieces(pieces: DataFrame, window: int, **planning: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id``, consecutive from 0, and an ``offset``.

    Pieces aren't split further, and ``planning`` is passed to :class:`~chatdigest.llm.packing_plan.Planner`.
    Ties are broken by ``doc_id`` and ``start``, duplicate pieces are all packed, and empty input gives empty output.
    Existing ``sequence_id`` and ``offset`` columns are overwritten, and other columns are preserved. Raises
    ``ValueError`` if a length is outside 1 to ``window``.
    """
    numbered, histogram = _numbered(pieces.drop("sequence_id", "offset"), window)
    return _assign_sequence_offsets(
        numbered, Planner(window, **planning).plan(histogram)
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` before padding, and piece ``offsets``.

    A sequence is padded to the window unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded = rpad(
        ids,
        (padded_length * _ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("parts.offset").alias("offsets"),
    )


def _numbered(pieces: DataFrame, window: int) -> tuple[DataFrame, dict[int, int]]:
    """Materialize the pieces as ``row`` structs with unique ids, and return them with their length histogram."""
    numbered = materialize(
        pieces.select(
            monotonically_increasing_id().alias("piece"), struct("*").alias("row")
        )
    )
    length = col("row.length")
    histogram = dict(
        numbered.groupBy(when(length.between(1, window), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces have no length from 1 to {window}")
    return numbered, histogram


def _cut(pieces: DataFrame, splits: Mapping[int, Sequence[int]]) -> DataFrame:
    """Split each piece whose length is in ``splits`` into parts of the given lengths."""
    spans = {
        str(length): list(zip(accumulate(sizes, initial=0), sizes))
        for length, sizes in splits.items()
    }
    piece_spans = literal(spans, "map<string, array<array<bigint>>>")[
        col("length").cast("string")
    ]
    parts = pieces.withColumn(
        "span", explode(coalesce(piece_spans, array(array(lit(0), "length"))))
    )
    offset = col("span")[0]
    length = col("span")[1]
    ids = substring(
        "ids", (offset * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
    )
    return parts.withColumns(
        {"start": col("start") + offset, "length": length, "ids": ids}
    ).drop("span")


def _assign_sequence_offsets(numbered: DataFrame, plan: Plan) -> DataFrame:
    sort_keys = numbered.select("piece", "row.doc_id", "row.start", "row.length")
    ranked = with_sorted_row_number(
        sort_keys, ["length", "doc_id", "start", "piece"], "position"
    )
    with_run = ranked.withColumn("run", _build_run_lookup(plan)("position"))
    assigned = with_run.withColumn(
        "sequence_id",
        expr("run.sequence + (position - run.start) div run.per_sequence"),
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("position"))
    )
    offsets = assigned.select(
        "piece", "sequence_id", (cumulative_length - col("length")).alias("offset")
    )
    return numbered.join(offsets, "piece").select("row.*", "sequence_id", "offset")


def _build_run_lookup(plan: Plan):
    """Build a lookup from a piece's position in size order to its run: the positions for one size of one pattern."""
    first_sequence_ids = accumulate((repeats for _, repeats in plan), initial=0)
    runs = sorted(
        (size, sequence_id, count, count * repeats)
        for (pattern, repeats), sequence_id in zip(plan, first_sequence_ids)
        for size, count in pattern.items()
    )
    _, sequence_ids, per_sequence, run_lengths = zip(*runs or [(0, 0, 1, 0)])
    starts = list(accumulate(run_lengths[:-1], initial=0))
    return step_function(
        starts, start=starts, sequence=sequence_ids, per_sequence=per_sequence
    )
