"""Exact Jaccard self-join on word shingles, and near-duplicate grouping by connected components.

Spark partitions candidate sets into bounded blocks, and each block is searched with DivideSkip.

1. A document with too many shingles unique to it can't match another. This prunes most of a corpus.
2. Identical sets are deduplicated to one representative, a *node*.
3. Prefix filtering: with shingles ordered from rare to common, two similar sets share a shingle in their
   prefixes, so a node is assigned to one block per prefix shingle. The block key is the first node containing
   the shingle, so the many shingles shared by a few near duplicates map to the same block.
4. When only groups are needed, most comparisons can be skipped. Each node is first searched in a single chunk,
   which resolves a dense group in linear time. Then, in every block that still has several groups, the nodes
   outside the largest group are searched in all of the block's chunks. No link between two groups is missed.
5. Positional filtering: the position of a block's shingles in a set bounds the size of its matches in that
   block (the ``reach`` column). Documents that merely share a long passage are therefore not compared with
   each other, however many there are.

Results are exact except for 64-bit hash collisions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from chatdigest.llm.columns import exclude_documents
from chatdigest.llm.divide_skip import InvertedLists
from chatdigest.llm.shingles import shingle_sets
from chatdigest.operators.graphs import connected_components
from chatdigest.operators.joins import having_keys, salted_lookup
from chatdigest.sources.scratch import materialize, stored

# Step 1 samples this multiple of the fraction of shingles in which two similar sets may differ.
_PREFILTER_MARGIN = 1.4


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking sets of ``width``-word shingles with a Jaccard similarity of at least ``min_percent``.

    ``chunk_sets`` and ``chunk_shingles`` are approximate limits on each chunk of a block; neither affects results.
    """

    width: int = 5
    min_percent: int = 75
    chunk_sets: int = 512
    chunk_shingles: int = 1_000_000

    def chunks(self, sets: Column, shingles: Column) -> Column:
        """Return the number of chunks needed for the given set and shingle counts."""
        return greatest(
            ceil(sets / self.chunk_sets), ceil(shingles / self.chunk_shingles)
        )


@stored
def near_duplicate_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) for each input row.

    Sets come from :func:`~chatdigest.llm.shingles.shingle_sets`, and the similarity threshold is inclusive.
    A text that is null or has no words matches nothing. Rows that share an id are in the same group; a row
    with a null id matches nothing and has a null group. Other columns are ignored.
    """
    sizes, duplicate_links, nodes = _build_nodes(documents, settings)
    routes = materialize(_assign_primary_blocks(nodes, settings))
    primary_links = materialize(_search_primary_blocks(nodes, routes, settings))
    labelled = routes.join(primary_links.select("node", "label"), "node", "left")
    cross_links = _search_blocks(
        nodes,
        labelled.withColumn("label", coalesce("label", "node")),
        settings,
        spanning=True,
    )
    links = materialize(
        duplicate_links.union(primary_links.select("a", "b")).union(
            cross_links.select("a", "b")
        )
    )
    groups = sizes.join(
        connected_components(links).withColumnRenamed("node", "doc_id"),
        "doc_id",
        "left",
    )
    return groups.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component, doc_id) AS component_id"
    )


@stored
def similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return similar pairs as ids ``a < b`` with their ``jaccard`` similarity.

    Documents with identical sets are paired only with their smallest id, which represents them in other pairs.
    The output is quadratic in the size of a near-duplicate group, so prefer groups where they suffice.
    Nulls, empty texts and duplicate ids are handled as in :func:`near_duplicate_groups`.
    """
    _, duplicate_links, nodes = _build_nodes(documents, settings)
    routes = materialize(_assign_primary_blocks(nodes, settings)).withColumn(
        "label", col("node")
    )
    links = duplicate_links.withColumn("jaccard", lit(1.0)).union(
        _search_blocks(nodes, routes, settings, spanning=False)
    )
    ordered = links.filter("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "jaccard"
    )
    return ordered.groupBy("a", "b").agg(F.max("jaccard").alias("jaccard"))


@stored
def link_counts(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the number of other similar documents, for each input row.

    Identical sets are counted by group size without enumerating their pairs, but distinct sets cost as much as in
    :func:`similar_pairs`. Duplicate rows count as one document, and different texts under one id count separately.
    A row with a null id or no words has no links. Other columns are ignored.
    """
    doc_key = when(col("doc_id").isNotNull(), xxhash64("doc_id", "text"))
    pairs = similar_pairs(documents.select(doc_key.alias("doc_id"), "text"), settings)
    members = documents.select("doc_id", doc_key.alias("b")).join(
        pairs.filter("jaccard = 1"), "b", "left"
    )
    members = materialize(members.select("doc_id", coalesce("a", "b").alias("a"), "b"))
    group_sizes = materialize(
        members.dropna().groupBy("a").agg(count_distinct("b").alias("members"))
    )

    near_pairs = pairs.filter("jaccard < 1")
    symmetric_pairs = near_pairs.select("a", "b").union(near_pairs.select("b", "a"))
    neighbors = salted_lookup(
        symmetric_pairs, group_sizes.withColumnRenamed("a", "b"), ["b"], ["a"]
    ).select("a", "members")
    totals = materialize(
        group_sizes.union(neighbors)
        .groupBy("a")
        .agg((F.sum("members") - 1).alias("n_links"))
    )
    return salted_lookup(members, totals, ["a"], ["b"]).select(
        "doc_id", zeroifnull("n_links").alias("n_links")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its near-duplicate group, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(documents, settings)
        .filter("component_id <> doc_id")
        .select("doc_id")
    )
    return exclude_documents(documents, duplicate_ids)


def _build_nodes(
    documents: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row set sizes, links from representatives ``a`` to duplicates ``b``, and the representatives' sets."""
    flagged = _flag_candidates(documents, settings)
    candidates = flagged.filter("suspect").select("doc_id", "fingerprint")
    groups = materialize(
        candidates.groupBy("fingerprint").agg(
            F.min("doc_id").alias("a"), count("*").alias("copies")
        )
    )
    members = salted_lookup(
        candidates,
        groups.filter("copies > 1"),
        ["fingerprint"],
        ["doc_id"],
        size_column="copies",
    )
    duplicate_links = members.filter("a <> doc_id").select(
        "a", col("doc_id").alias("b")
    )

    representatives = having_keys(
        documents.select("doc_id", "text"), groups.select(col("a").alias("doc_id"))
    )
    sets = shingle_sets(representatives, settings.width)
    nodes = sets.select(
        monotonically_increasing_id().alias("node"), "doc_id", "size", "shingles"
    )
    return flagged.select("doc_id", "size"), duplicate_links, materialize(nodes)


@stored
def _flag_candidates(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Flag each row that may have a near duplicate in the ``suspect`` column.

    Rows are pruned by counting the shingles that no other row has, within a sample of the hash range.
    Sampling can produce false positives, but never false negatives.
    """
    sample_fraction = _PREFILTER_MARGIN * (1 - settings.min_percent / 100)
    sets = shingle_sets(documents, settings.width, sample_fraction)
    sets = materialize(sets.withColumn("row", monotonically_increasing_id()))
    postings = sets.select("row", explode("shingles").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        F.min("row").alias("row"), count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("row")
        .agg(count("*").alias("unshared"))
    )
    size = col("size")
    can_meet_threshold = (
        100 * (size - zeroifnull("unshared")) >= settings.min_percent * size
    )
    is_candidate = (can_meet_threshold & (size > 0) & col("doc_id").isNotNull()).alias(
        "suspect"
    )
    return sets.join(unique_counts, "row", "left").select(
        "doc_id", "size", "fingerprint", is_candidate
    )


def _assign_primary_blocks(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign nodes to their candidate ``blocks``, dropping nodes that have none.

    ``home`` is the primary block, which covers the largest number of the node's shingles, and ``typical``
    scores how common the node's shingles are.
    """
    postings = nodes.select("node", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("block")
    )
    shingle_stats = materialize(shingle_stats.filter("holders > 1"))
    shared = salted_lookup(
        postings, shingle_stats, ["shingle"], ["node"], size_column="holders"
    ).filter("holders > 1")
    shingle_counts = (
        shared.groupBy("node", "holders", "block")
        .count()
        .join(nodes.select("node", "size"), "node")
    )

    # The suffix starting at the first shingle two sets share contains their entire overlap.
    suffix_length = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("holders"), desc("block"))
    )
    blocks = (
        shingle_counts.withColumn("from_here", suffix_length)
        .groupBy("node", "size", "block")
        .agg(
            F.max("from_here").alias("overlap"),
            F.sum("count").alias("shingles"),
            F.sum(col("count") * log("holders")).alias("commonness"),
        )
    )
    min_percent = int(settings.min_percent)
    max_match_size = expr(
        f"overlap * {100 + min_percent} div {min_percent} - size"
    ).alias("reach")
    in_prefix = 100 * col("overlap") >= min_percent * col("size")
    routes = blocks.groupBy("node", "size").agg(
        collect_list(when(in_prefix, struct("block", max_match_size))).alias("blocks"),
        max_by("block", struct("shingles", "block")).alias("home"),
        (F.sum("commonness") / col("size")).alias("typical"),
    )
    return routes.filter(F.size("blocks") > 0)


def _search_primary_blocks(
    nodes: DataFrame, routes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Cluster the nodes within each chunk of their primary block.

    Returns each relabelled ``node``, its new ``label``, and their respective document ids ``b`` and ``a``.
    A block's pivot, the node with the highest ``typical`` score, is replicated to all its chunks and labels
    its group in each, which connects the chunks.
    """
    block_stats = routes.groupBy("home").agg(
        count("*").alias("sets"),
        settings.chunks(count("*"), F.sum("size")).alias("chunks"),
        max_by("node", struct("typical", "node")).alias("centre"),
    )
    block_stats = materialize(block_stats.filter("sets > 1"))
    members = salted_lookup(
        routes.select("node", "home"),
        block_stats,
        ["home"],
        ["node"],
        size_column="sets",
    ).dropna()
    is_pivot = col("node") == col("centre")
    chunk_id = explode(
        when(is_pivot, _all_chunk_ids("chunks")).otherwise(array(_chunk_id("chunks")))
    )
    assignments = members.select(
        "node", "home", is_pivot.alias("central"), chunk_id.alias("chunk")
    )
    min_percent = settings.min_percent

    def search_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("size")
        index = InvertedLists(
            chunk["shingles"].to_numpy(), np.ones(len(chunk), bool), min_percent
        )
        pivot = chunk["central"].to_numpy().argmax()
        labels = np.arange(len(chunk))
        unvisited = np.ones(len(chunk), bool)
        for query in [pivot, *range(len(chunk))]:
            # Links between the pivot's group and another group are found when the other group is queried.
            if unvisited[query] and (query == pivot or labels[query] != pivot):
                unvisited[query] = False
                matches = [
                    other
                    for other, _ in index.search(
                        query, unvisited & (labels != labels[query])
                    )
                ]
                merge_mask = np.isin(labels, labels[[query, *matches]])
                labels[merge_mask] = pivot if merge_mask[pivot] else query
        changed = np.flatnonzero(labels != np.arange(len(chunk)))
        node_ids = chunk["node"].to_numpy()
        doc_ids = chunk["doc_id"].to_numpy()
        return pa.table(
            {
                "node": node_ids[changed],
                "label": node_ids[labels[changed]],
                "a": doc_ids[labels[changed]],
                "b": doc_ids[changed],
            }
        )

    chunks = assignments.join(nodes, "node").groupBy("home", "chunk")
    return chunks.applyInArrow(search_chunk, "node long, label long, a long, b long")


def _roles(routes: DataFrame) -> DataFrame:
    """Assign index and query (``asks``) roles to nodes on both ``side``s of each block that has several groups.

    The smaller set of a similar pair has ``reach >= size``, which puts it in the block's core. Nodes outside
    the largest group query the core, and those that are in the core also query the rest of the largest group.
    """
    members = materialize(routes.select("node", "size", "label", inline("blocks")))
    groups = members.groupBy("block", "label").agg(
        count("*").alias("sets"), F.min("size").alias("smallest")
    )
    blocks = groups.groupBy("block").agg(
        count("*").alias("groups"),
        F.sum("sets").alias("members"),
        max_by("label", struct("sets", "label")).alias("largest"),
        F.min("smallest").alias("smallest"),
    )
    candidates = salted_lookup(
        members,
        materialize(blocks.filter("groups > 1")),
        ["block"],
        ["node"],
        size_column="members",
    )
    in_core = col("reach") >= col("size")
    outside_largest = col("label") != col("largest")
    role_conditions = {
        "struct('core' AS side, false AS asks)": in_core,
        "struct('core' AS side, true AS asks)": outside_largest,
        "struct('rest' AS side, false AS asks)": ~in_core & ~outside_largest,
        "struct('rest' AS side, true AS asks)": in_core & outside_largest,
    }
    roles = array_compact(
        array(
            *(
                when(condition, expr(role))
                for role, condition in role_conditions.items()
            )
        )
    )
    return candidates.filter("reach >= smallest").select(
        "node", "size", "label", "block", inline(roles)
    )


def _search_blocks(
    nodes: DataFrame, routes: DataFrame, settings: JoinSettings, spanning: bool
) -> DataFrame:
    """Return links ``(a, b, jaccard)`` between differently labelled nodes; if ``spanning``, enough to connect them.

    On each side of a block, every batch of query nodes is matched against every chunk of indexed nodes.
    """

    def count_chunks(condition: Column) -> Column:
        return settings.chunks(count_if(condition), F.sum(when(condition, col("size"))))

    def make_task(batch: Column, chunk: Column) -> Column:
        return struct(batch.alias("batch"), chunk.alias("chunk"))

    roles = materialize(_roles(routes))
    keys = ["block", "side"]
    is_query = col("asks")
    counts = (
        count("*").alias("roles"),
        count_chunks(is_query).alias("batches"),
        count_chunks(~is_query).alias("chunks"),
    )
    with_counts = salted_lookup(
        roles,
        materialize(roles.groupBy(keys).agg(*counts)),
        keys,
        ["node"],
        size_column="roles",
    )
    index_tasks = transform(
        _all_chunk_ids("batches"), lambda batch: make_task(batch, _chunk_id("chunks"))
    )
    query_tasks = transform(
        _all_chunk_ids("chunks"), lambda chunk: make_task(_chunk_id("batches"), chunk)
    )
    tasks = inline(when(is_query, query_tasks).otherwise(index_tasks))
    assignments = with_counts.filter("batches > 0 AND chunks > 0").select(
        "node", "label", "asks", *keys, tasks
    )
    min_percent = settings.min_percent

    def search_chunk(table: pa.Table) -> pa.Table:
        table, links = table.sort_by("size"), []
        query_mask = table["asks"].to_numpy()
        labels = table["label"].to_numpy().copy()
        index = InvertedLists(table["shingles"].to_numpy(), ~query_mask, min_percent)
        for query in np.flatnonzero(query_mask):
            for other, overlap in index.search(
                query, ~query_mask & (labels != labels[query])
            ):
                if labels[other] != labels[query]:
                    links.append((query, other, overlap))
                    if spanning:
                        labels[labels == labels[other]] = labels[query]
        left, right, overlap = np.array(links, np.int64).reshape(-1, 3).T
        doc_ids = table["doc_id"].to_numpy()
        union_sizes = index.sizes[left] + index.sizes[right] - overlap
        return pa.table(
            {"a": doc_ids[left], "b": doc_ids[right], "jaccard": overlap / union_sizes}
        )

    task_groups = assignments.join(nodes, "node").groupBy(*keys, "batch", "chunk")
    return task_groups.applyInArrow(search_chunk, "a long, b long, jaccard double")


def _chunk_id(count_column: str) -> Column:
    return pmod(xxhash64("node"), col(count_column))


def _all_chunk_ids(count_column: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_column) - 1)
