"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

Documents with equivalent shingle sets are first grouped into equivalence classes. Each class is
indexed in one shard of bounded size, with other classes that have the same most frequent prefix
token, and probes only the shards it shares a prefix token with. Each task builds a prefix tree for
its shard and streams the probes through it, so a whole group never has to fit in memory.

Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer words than the
shingle size forms a single shingle; null texts and texts without words never match. Each row is a
document, so duplicate rows are treated like any other duplicates. Null ids sort last.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettally.llm.batches import text_slices
from fleettally.llm.frames import filter_by_key, materialize_to_storage
from fleettally.llm.prefix_tree import OrderedSet, PrefixTree
from fleettally.llm.shingles import CHUNK_BYTES, build_ordered_sets
from fleettally.operators.graph import connected_components
from fleettally.operators.joins import join_summary

_TILE_KEYS = ("anchor", "shard", "lane")
_Hits = Iterator[tuple[int, np.ndarray, np.ndarray]]
_LinkEmitter = Callable[
    [PrefixTree, list[OrderedSet], _Hits], Iterator[tuple[int, int, int]]
]


class SimilarityConfig(NamedTuple):
    """Settings for the similarity join.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``threshold``. ``chunk_bytes`` and ``shard_tokens`` limit memory use per task and don't
    affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    chunk_bytes: int = CHUNK_BYTES
    shard_tokens: int = 1 << 16

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive and the threshold above 0 and at most 1"
            )
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarPairs(NamedTuple):
    """All similar pairs, stored per equivalence class rather than per document.

    ``members`` maps each ``doc_id`` to a ``class_id``, the smallest id in its class. All documents
    in a class are linked to each other. ``links`` has class pairs with ``left_id < right_id`` and
    their ``jaccard`` similarity, which applies to every document pair across the two classes.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return the similar pairs of equivalence classes and each document's class membership."""
    rows, classes = _group_by_signature(docs, config)
    class_ids = classes.select("signature", F.col("first.doc_id").alias("class_id"))
    members = _join_class_columns(rows, class_ids).select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    pairs = _join_classes(classes, config, _emit_all_links)
    for side in ("left", "right"):
        endpoints = classes.select("node", "first.doc_id", "size")
        pairs = pairs.join(endpoints.toDF(side, f"{side}_id", f"{side}_size"), side)
    union_size = F.col("left_size") + F.col("right_size") - F.col("count")
    links = pairs.select(
        F.least("left_id", "right_id").alias("left_id"),
        F.greatest("left_id", "right_id").alias("right_id"),
        (F.col("count") / union_size).alias("jaccard"),
    )
    return SimilarPairs(members, links)


def find_similarity_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the smallest id in the connected component. Each task counts the links it
    finds and reduces them to spanning trees, so the full set of links is never shuffled.
    """
    return _compute_groups(docs, config).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the first document of each connected component, deduplicating its row if needed."""
    linked_docs = _compute_groups(docs, config).filter(F.col("n_links") > 0)
    duplicate_keys = materialize_to_storage(
        linked_docs.groupBy("doc", (F.col("doc") == F.col("leader.doc")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    unique_docs = filter_by_key(docs, duplicate_keys, "left_anti")
    duplicate_leader_keys = duplicate_keys.filter("leads")
    if duplicate_leader_keys.isEmpty():
        return unique_docs
    deduped_leaders = filter_by_key(
        docs, duplicate_leader_keys, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.unionByName(deduped_leaders)


def _group_by_signature(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their signatures, and one class per signature with a ``node`` id."""
    rows = materialize_to_storage(
        build_ordered_sets(docs, config.words, config.ratio, config.chunk_bytes)
    )
    classes = materialize_to_storage(
        rows.filter(F.col("signature").isNotNull())
        .groupBy("signature", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc", "doc_id")).alias("first"),
            F.first("tokens").alias("tokens"),
            F.first("prefix").alias("prefix"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    return rows.drop("tokens", "prefix"), classes


def _join_class_columns(rows: DataFrame, class_attributes: DataFrame) -> DataFrame:
    """Join class columns on ``signature``. Rows with a null signature bypass the shuffle."""
    null_signature_rows = rows.filter(F.col("signature").isNull())
    return rows.join(class_attributes, "signature").unionByName(
        null_signature_rows, allowMissingColumns=True
    )


def _compute_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    rows, classes = _group_by_signature(docs, config)
    spanning_links = materialize_to_storage(
        _join_classes(classes, config, _emit_spanning_links)
    )
    degrees = spanning_links.groupBy(F.col("left").alias("node")).agg(
        F.sum("count").alias("outside")
    )
    class_components = materialize_to_storage(
        classes.join(
            connected_components(spanning_links.select("left", "right")), "node", "left"
        )
        .join(degrees, "node", "left")
        .select(
            "signature",
            "first",
            F.coalesce("root", "node").alias("root"),
            (F.col("copies") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"),
        )
    )
    leaders = class_components.groupBy("root").agg(F.min("first").alias("leader"))
    return _join_class_columns(
        rows, join_summary(class_components, leaders, ["root"])
    ).select(
        "doc_id",
        "doc",
        "size",
        F.coalesce("leader", F.struct("doc", "doc_id")).alias("leader"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _join_classes(
    classes: DataFrame, config: SimilarityConfig, report: _LinkEmitter
) -> DataFrame:
    """Self-join the classes and return the ``left, right, count`` rows ``report`` emits per shard.

    To handle skew, each shard is replicated across as many salt values (``lane``) as its group has
    shards, and each probe is hashed to one of them. This keeps the work per task from growing with
    the group size.
    """
    all_salts = F.sequence(F.lit(0), F.col("lanes") - 1)
    probe_salt = F.array(F.pmod(F.hash("node"), F.col("lanes")))
    return (
        _route_to_shards(classes, config.shard_tokens)
        .join(classes.select("node", "size", "copies", "tokens"), "node")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), "last_shard")))
        .withColumn(
            "visiting", ~(F.col("at_home") & (F.col("shard") == F.col("last_shard")))
        )
        .withColumn(
            "lane",
            F.explode(F.when(F.col("visiting"), probe_salt).otherwise(all_salts)),
        )
        .select(*_TILE_KEYS, "visiting", "node", "size", "copies", "tokens")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "visiting", "node")
        .mapInArrow(
            partial(_search_shards, threshold=config.ratio, report=report),
            "left bigint, right bigint, count bigint",
        )
    )


def _route_to_shards(classes: DataFrame, shard_tokens: int) -> DataFrame:
    """Route each ``node`` to shards 0 through ``last_shard`` of each target group ``anchor``.

    A class is assigned to the group of its most frequent prefix token, which near-duplicates tend
    to share. When two groups share a prefix token, the smaller probes the larger, and within a
    group each shard probes the preceding shards. Each candidate pair is compared exactly once.
    """
    prefixes = classes.select("node", "size", F.explode("prefix").alias("token"))
    token_counts = prefixes.groupBy("token").count().filter(F.col("count") > 1)
    node_anchors = materialize_to_storage(
        join_summary(prefixes, token_counts, ["token"])
        .groupBy("node", "size")
        .agg(F.collect_list(F.struct("count", "token")).alias("prefix"))
        .select(
            "node",
            "size",
            F.array_max("prefix")["token"].alias("anchor"),
            "prefix.token",
        )
    )
    group_weights = node_anchors.groupBy("anchor").agg(
        F.sum(F.least("size", F.lit(shard_tokens))).alias("weight")
    )
    postings = materialize_to_storage(
        join_summary(node_anchors, group_weights, ["anchor"]).select(
            "node",
            F.struct("weight", "anchor").alias("home"),
            F.explode("token").alias("token"),
        )
    )
    target_groups = postings.select("token", F.col("home").alias("host")).distinct()
    is_own_group = F.col("home") == F.col("host")
    num_shards = F.ceil(F.col("host.weight") / shard_tokens)
    last_shard = F.when(is_own_group, F.pmod(F.xxhash64("node"), num_shards)).otherwise(
        num_shards - 1
    )
    return (
        postings.join(target_groups, "token")
        .filter(F.col("home") <= F.col("host"))
        .select("node", "host.anchor", is_own_group, last_shard, num_shards)
        .toDF("node", "anchor", "at_home", "last_shard", "lanes")
        .distinct()
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, report: _LinkEmitter
) -> Iterator[pa.RecordBatch]:
    links = chain.from_iterable(
        report(*search) for search in _iter_shard_searches(batches, threshold)
    )
    for rows in batched(links, 1 << 16):
        yield pa.record_batch(
            list(np.array(rows, np.int64).T), ["left", "right", "count"]
        )


def _iter_shard_searches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple[PrefixTree, list[OrderedSet], _Hits]]:
    """Build each shard's prefix tree, self-join it for salt 0 only, and run each salt's probes."""
    rows = (
        row
        for batch in batches
        for row_slice in text_slices(batch["tokens"])
        for row in zip(*batch[row_slice].to_pydict().values())
    )
    tree = indexed_shard = None
    for (*shard, salt, is_probe), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        sets = (OrderedSet(*row[4:7], np.frombuffer(row[7], np.int64)) for row in group)
        if not is_probe:
            tree = PrefixTree(list(sets), threshold)
            indexed_shard = shard
            for probes in tree.batches(iter(tree.sets[1:] if salt == 0 else [])):
                yield tree, probes, _find_self_join_hits(tree, probes)
        elif shard == indexed_shard:
            for probes in tree.batches(sets):
                yield tree, probes, tree.search(probes)


def _find_self_join_hits(tree: PrefixTree, probes: list[OrderedSet]) -> _Hits:
    """Yield the matches among the tree's own sets, emitting each pair once."""
    nodes = np.array([probe.node for probe in probes])
    for index, hits, overlaps in tree.search(probes):
        is_later_node = nodes[hits] > tree.sets[index].node
        if is_later_node.any():
            yield index, hits[is_later_node], overlaps[is_later_node]


def _emit_all_links(tree: PrefixTree, probes: list[OrderedSet], found: _Hits):
    """Yield each linked pair of nodes with its intersection size."""
    for index, hits, overlaps in found:
        for hit, overlap in zip(hits.tolist(), overlaps.tolist()):
            yield tree.sets[index].node, probes[hit].node, overlap


def _emit_spanning_links(tree: PrefixTree, probes: list[OrderedSet], found: _Hits):
    """Emit each linked node once, with its local component's smallest node and its link count."""
    sets = [*tree.sets, *probes]
    nodes, node_indices = np.unique(
        [member.node for member in sets], return_inverse=True
    )
    copies = np.array([member.copies for member in sets])
    labels = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for index, hits, _ in found:
        neighbors = hits + len(tree.sets)
        link_counts[node_indices[index]] += copies[neighbors].sum()
        link_counts[node_indices[neighbors]] += copies[index]
        label = labels[node_indices[index]]
        neighbor_labels = labels[node_indices[neighbors]]
        if (neighbor_labels != label).any():
            label_map = np.arange(len(nodes))
            label_map[neighbor_labels] = label_map[label] = min(
                label, neighbor_labels.min()
            )
            labels = label_map[labels]
    is_linked = link_counts > 0
    return zip(
        nodes[is_linked].tolist(),
        nodes[labels[is_linked]].tolist(),
        link_counts[is_linked].tolist(),
    )
