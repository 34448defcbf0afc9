"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

A pair of texts is verified only if their prefixes share a token under every ordering (Rong et al.,
2013). The result is the connected components of the similarity graph. No match is missed, yet even
a group of a million near-duplicates is never expanded into all of its pairs:

1. A first pass counts shingle frequencies in a fixed-size counter table, so that the orderings can
   put rare shingles first.
2. A second pass builds postings for the prefixes of the first ordering, and prunes texts that share
   too few prefix tokens to have a match. Identical texts are deduplicated into one node.
3. Each remaining node is compared with the leader (the most representative node) of each of its
   MinHash buckets. This connects most of a group with one comparison per member.
4. Nodes are partitioned into blocks of bounded size. Blocks that are not yet connected are joined
   on their prefixes under each ordering, and those that match under all orderings are compared
   node by node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import (
    WorkerCachedBroadcast,
    temp_column_name,
    slice_by_size,
    chunk_text_batches,
    text_of,
)
from marketlake.llm.hashing import mix64
from marketlake.llm.postings import build_numbered_postings, token_window_spec
from marketlake.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from marketlake.llm.shingle_counts import count_shingles
from marketlake.llm.shingles import (
    CandidatePairs,
    PrefixFilter,
    counter_indexes,
    compute_frequency_levels,
)
from marketlake.llm.staging import Store, broadcast_if_small, scratch_tables
from marketlake.operators.frames import join_null_safe, with_group_totals
from marketlake.operators.graph import connected_components, label_local_components
from marketlake.session import checkpoint

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
NUM_ORDERINGS = 3
BLOCK_BYTES = 2**19

_MIN_HASHES = 4

# Per-node overhead added to the text size, so that blocks of short texts also stay small.
_NODE_BYTES = 1024

# Step 2 extends prefixes by 1 / _EXTRA_PART, and a match must share that many additional tokens.
_EXTRA_PART = 5


def cluster_by_similarity(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    num_orderings: int = NUM_ORDERINGS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Two rows match if the Jaccard similarity of their shingle sets is greater than or equal to
    ``threshold``. ``component_id`` is the minimum ``doc_id`` in the connected component. Also
    returns ``node``, a digest of the text, and ``component``, the minimum digest in the cluster.

    Text that is null, empty or has no words has no shingles and matches nothing, not even its
    duplicates. All other duplicate rows match each other. ``component_id`` is null only if every id
    in the cluster is null. Empty input returns an empty DataFrame. Shingles are compared by their
    64-bit hashes.
    """
    with scratch_tables(docs.sparkSession) as store:
        join = _SimilarityJoin(
            docs, shingle_words, threshold, num_orderings, block_bytes, store
        )
        labeled = _with_component(join.rows, join.components())
        aggregates = [F.min("doc_id").alias("least"), F.count("*").alias("members")]
        has_shingles = F.col("n_shingles") > 0
        clusters = with_group_totals(store(labeled), ["component"], *aggregates).select(
            "doc_id",
            "n_shingles",
            F.when(has_shingles, F.col("least"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
            F.when(has_shingles, F.col("members")).otherwise(1).alias("component_size"),
            "node",
            "component",
        )
        return checkpoint(clusters)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    num_orderings: int = NUM_ORDERINGS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return every matching pair of distinct texts as ``a``, ``b`` and ``similarity``.

    Identical texts are represented by their minimum ``doc_id``, and ``a`` is the smaller id of the
    pair. Matching is the same as in ``cluster_by_similarity``, but here the output grows
    quadratically with the size of a near-duplicate group.
    """
    with scratch_tables(docs.sparkSession) as store:
        join = _SimilarityJoin(
            docs, shingle_words, threshold, num_orderings, block_bytes, store
        )
        edges, ids = join.links(), join.rows.groupBy("node").agg(F.min("doc_id"))
        for side in "ab":
            edges = join_null_safe(edges, ids.toDF(side, f"id_{side}"), [side])
        pair = F.array_sort(F.array("id_a", "id_b"))
        return checkpoint(
            edges.select(pair[0].alias("a"), pair[1].alias("b"), "similarity")
        )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one row per ``cluster_by_similarity`` cluster, preserving all columns.

    The row with the minimum ``doc_id`` is kept, with nulls last. Ties are broken by text digest.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    duplicates = cluster_by_similarity(docs, **kwargs).filter("component_size > 1")
    rows = duplicates.groupBy("component", "node", "doc_id").agg(
        (F.count("*") > 1).alias("repeated")
    )
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    ranked = with_group_totals(rows, ["component"], F.min(sort_key).alias("best"))
    flagged = ranked.select(
        "node", "doc_id", "repeated", (sort_key == F.col("best")).alias("stays")
    )
    affected_rows = checkpoint(flagged.filter("repeated OR NOT stays"))
    temp_name = temp_column_name()

    decision = F.col(temp_name)
    decisions = broadcast_if_small(affected_rows, 64).select(
        F.struct("*").alias(temp_name)
    )
    same_id = F.col("doc_id").eqNullSafe(decision["doc_id"])
    join_condition = same_id & (_digest(text_of()) == decision["node"])
    unaffected_docs = docs.join(decisions, join_condition, "left_anti")
    if affected_rows.filter("stays").isEmpty():
        return unaffected_docs
    exact_duplicates = docs.join(decisions.filter(decision["stays"]), join_condition)
    return unaffected_docs.union(
        exact_duplicates.dropDuplicates([temp_name]).drop(temp_name)
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


class _SimilarityJoin:
    """The stages of the self-join. ``rows`` holds each document's ``node`` and ``n_shingles``."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        num_orderings: int,
        block_bytes: int,
        store: Store,
    ):
        if not (0 < threshold <= 1 and shingle_words > 0 and 0 < num_orderings < 31):
            raise ValueError(
                "need 0 < threshold <= 1, shingles of a word or more, 1 to 30 orders"
            )
        self._texts = docs.select("doc_id", text_of().alias("text"))
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._orders = num_orderings
        self._block_bytes = block_bytes
        self._store = store
        hashed_docs = self._texts.withColumn("node", _digest(F.col("text")))
        self.rows, counts = count_shingles(hashed_docs, shingle_words, store)
        prefix_filter = PrefixFilter(
            shingle_words,
            self._threshold,
            num_orderings,
            compute_frequency_levels(counts),
        )
        self._shared = WorkerCachedBroadcast(docs.sparkSession, prefix_filter)

    def links(self) -> DataFrame:
        """Return all edges. No block is known to be connected, so all are marked ``loose``."""
        nodes = self._store(self._described(self._with_possible_partners()))
        families = nodes.withColumns(
            {"loose": F.lit(True), "family": F.col("min_hashes")[0]}
        )
        pairs = self._compared(
            self._block_tiles(self._in_blocks(nodes, families)), thinned=False
        )
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        return (
            pairs.filter("linked AND a != b")
            .select(*endpoints, "similarity")
            .distinct()
        )

    def components(self) -> DataFrame:
        nodes = self._store(self._described(self._with_possible_partners()))
        leader_pairs = self._compared(self._leader_tiles(nodes), thinned=False)
        leader_edges = leader_pairs.filter("linked")
        initial_components = connected_components(
            leader_edges, edge_count=leader_edges.count()
        )
        members = self._in_blocks(
            nodes, self._families(nodes, leader_pairs, initial_components)
        )
        block_edges = self._compared(self._block_tiles(members), thinned=True)
        if block_edges.isEmpty():
            return initial_components
        initial_edges = initial_components.select(
            F.col("component").alias("a"), F.col("node").alias("b")
        )
        edges = block_edges.select("a", "b").union(initial_edges)
        return connected_components(edges, edge_count=edges.count())

    def _with_possible_partners(self) -> DataFrame:
        """Return distinct texts sharing enough extended-prefix tokens with size-compatible sets."""
        filter_bc, (num, denom) = self._shared, self._threshold.as_integer_ratio()

        def build_postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
            sets = filter_bc.value.sets(chunk["text"])
            extra = sets.lengths * (denom - num) // (_EXTRA_PART * denom)
            prefixes = filter_bc.value.prefixes(sets, 0, extra)
            rows = prefixes.row_of_values()
            tokens = prefixes.values.view(np.int64)
            sizes = sets.lengths.astype(np.int32)[rows]
            return pa.record_batch(
                {"key": chunk["key"].take(rows), "size": sizes, "token": tokens}
            )

        keyed = self._texts.select("text", F.xxhash64("text").alias("key"))
        postings = build_numbered_postings(
            keyed, build_postings, "key long, size int, token long"
        )
        size = F.col("size").cast("long")
        size_window = token_window_spec().orderBy("size", "key")

        def has_compatible_neighbor(offset_fn: Callable[[str], Column]) -> Column:
            other_key, other_size = (
                offset_fn(name).over(size_window).cast("long")
                for name in ("key", "size")
            )
            sizes_compatible = (
                F.least(size, other_size) * denom >= F.greatest(size, other_size) * num
            )
            return (other_key != F.col("key")) & sizes_compatible

        # A token repeated within a pool exposes only one of its set sizes, so it can't be pruned.
        full_window = size_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        has_repeats = F.max("repeat").over(full_window) > 0
        is_candidate = (
            has_repeats
            | has_compatible_neighbor(F.lag)
            | has_compatible_neighbor(F.lead)
        )
        hits = (
            postings.withColumn("useful", is_candidate)
            .filter("useful")
            .groupBy("key", "size")
            .count()
        )
        min_extra = (
            f"(size * {num}L DIV {denom}) * {denom - num} DIV {_EXTRA_PART * denom}"
        )
        keys = self._store(hits.filter(f"count > {min_extra}").select("key"))
        candidates = keyed.join(broadcast_if_small(keys, 16), "key", "left_semi")
        return candidates.select("text").distinct()

    def _described(self, texts: DataFrame) -> DataFrame:
        """Add ``node``, ``bytes``, ``min_hashes`` and ``oddity`` (lower for common shingles)."""
        filter_bc = self._shared

        def compute_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_text_batches(batches):
                sets = filter_bc.value.sets(chunk["text"])
                levels = RaggedArray(
                    filter_bc.value.levels[counter_indexes(sets.values)], sets.offsets
                )
                hashes = (mix64(sets.values, -2 - seed) for seed in range(_MIN_HASHES))
                min_hashes = np.stack(
                    [np.minimum.reduceat(h, sets.offsets[:-1]) for h in hashes], 1
                )
                chunk = chunk.append_column(
                    "min_hashes", pa.array(list(min_hashes.view(np.int64)))
                )
                yield chunk.append_column(
                    "oddity", pa.array(-levels.sums() / sets.lengths)
                )

        nodes = texts.select("text", _digest(F.col("text")).alias("node"))
        nodes = nodes.withColumn(
            "bytes", F.octet_length("text").cast("long") + _NODE_BYTES
        )
        schema = "text string, node binary, bytes long, min_hashes array<long>, oddity double"
        return nodes.mapInArrow(compute_features, schema)

    def _leader_tiles(self, nodes: DataFrame) -> DataFrame:
        """Pair each node with its MinHash bucket leaders.

        Leaders more than twice the node's size are deferred to the cheaper block comparison.
        """
        buckets = nodes.select(
            "node", "oddity", "bytes", F.explode("min_hashes").alias("bucket")
        )
        leader = F.min(F.struct("oddity", "node", "bytes")).alias("leader")
        with_leader = with_group_totals(buckets, ["bucket"], leader)
        with_leader = with_leader.filter(
            "leader.node != node AND leader.bytes <= 2 * bytes"
        )
        pairs = self._store(
            with_leader.selectExpr(
                "leader.node AS left_id", "node AS right_id"
            ).distinct()
        )
        singleton = F.array(F.struct("node", "text")).alias("members")
        return _build_tiles(pairs, nodes.select(F.col("node").alias("id"), singleton))

    def _families(
        self, nodes: DataFrame, leader_pairs: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Assign each node a blocking key, ``family``, based on its known component.

        Nodes that passed the filters with their leader but failed verification are marked
        ``loose``. They would also pass the filters with each other, so they are grouped by leader.
        """
        leaders = leader_pairs.join(
            nodes.select(F.col("node").alias("a"), "oddity"), "a"
        )
        best_leader = F.min(F.struct("oddity", "a", "linked")).alias("leader")
        node_leaders = leaders.groupBy(F.col("b").alias("node")).agg(best_leader)
        assignments = _with_component(nodes.select("node", "bytes"), components).join(
            node_leaders, "node", "left"
        )
        is_unmatched = F.col("leader.linked").eqNullSafe(False)
        blocking_key = F.xxhash64(
            is_unmatched,
            F.when(is_unmatched, F.col("leader.a")).otherwise(F.col("component")),
        )
        assignments = assignments.select(
            "node", "bytes", is_unmatched.alias("loose"), blocking_key.alias("family")
        )
        return self._store(assignments)

    def _in_blocks(self, nodes: DataFrame, families: DataFrame) -> DataFrame:
        """Assign each node a ``block`` and a ``label``. Only different labels need to be joined.

        Blocks of the same component share a label. Each ``loose`` block has its own label and is
        also compared with itself.
        """
        num_blocks = F.ceil(F.sum("bytes") / self._block_bytes).alias("parts")
        block = F.xxhash64("family", F.pmod(F.xxhash64("node"), "parts"))
        label = F.when(F.col("loose"), block).otherwise(F.col("family"))
        layout = with_group_totals(families, ["family"], num_blocks)
        layout = layout.select(
            "node", "loose", block.alias("block"), label.alias("label")
        )
        return self._store(
            nodes.select("node", "text").join(layout, "node").repartition("block")
        )

    def _block_tiles(self, members: DataFrame) -> DataFrame:
        blocks = members.select("label", "block", "loose").distinct()
        pairs = self._labels_meeting_in_all_orders(members)
        for side in ("left", "right"):
            side_blocks = blocks.select(
                F.col("label").alias(side), F.col("block").alias(f"{side}_id")
            )
            pairs = join_null_safe(pairs, side_blocks, [side])
        self_pairs = blocks.filter("loose").select("block", "block")
        pairs = self._store(pairs.select("left_id", "right_id").union(self_pairs))
        block_ids = pairs.select(
            F.explode(F.array("left_id", "right_id")).alias("block")
        ).distinct()
        contents = members.join(block_ids, "block", "left_semi").groupBy(
            F.col("block").alias("id")
        )
        texts = F.collect_list(F.struct("node", "text")).alias("members")
        return _build_tiles(pairs, self._store(contents.agg(texts)))

    def _labels_meeting_in_all_orders(self, members: DataFrame) -> DataFrame:
        """Return label pairs (``left``, ``right``) that pass every ordering's prefix filter."""
        filter_bc = self._shared

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_text_batches(batches):
                profiles = filter_bc.value.profile(chunk["text"])
                for ordering, prefixes in enumerate(profiles.prefixes):
                    rows = prefixes.row_of_values()
                    sizes = profiles.sets.lengths[rows]
                    postings = {
                        "token": prefixes.values.view(np.int64),
                        "label": chunk["label"].take(rows),
                        "order": np.full(len(rows), 1 << ordering, np.int32),
                        "size": sizes,
                        "reach": filter_bc.value.largest_partner(
                            sizes, concat_ranges(0, prefixes.lengths)
                        ),
                    }
                    groups = pa.table(postings).group_by(
                        ["token", "label", "order"], False
                    )
                    merged = groups.aggregate([("size", "min"), ("reach", "max")])
                    yield from merged.rename_columns(list(postings)).to_batches()

        texts = members.select("label", "text").sortWithinPartitions("label")
        partial_postings = texts.mapInArrow(
            build_postings, "token long, label long, order int, size long, reach long"
        )
        bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
        postings = partial_postings.groupBy("token", "order", "label").agg(*bounds)
        pair_filter = "x.label < y.label AND x.size <= y.reach AND y.size <= x.reach"
        matches = (
            postings.alias("x")
            .join(postings.alias("y"), ["token", "order"])
            .filter(pair_filter)
        )
        pairs = matches.groupBy(
            F.col("x.label").alias("left"), F.col("y.label").alias("right")
        )
        ordering_counts = pairs.agg(F.bit_count(F.bit_or("order")).alias("orders"))
        return ordering_counts.filter(F.col("orders") == self._orders)

    def _compared(self, tiles: DataFrame, thinned: bool) -> DataFrame:
        """Return each tile's ``CandidatePairs``, or a spanning forest of matches if ``thinned``."""
        filter_bc = self._shared

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_size(
                    _text_bytes(batch["left"]) + _text_bytes(batch["right"])
                ):
                    yield _compare_tiles(batch[row_slice], filter_bc.value, thinned)

        schema = "a binary, b binary, similarity double, linked boolean"
        return self._store(tiles.mapInArrow(compare_batches, schema))


def _build_tiles(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Look up the ``members`` of ``left_id`` and ``right_id`` as columns ``left`` and ``right``."""
    for side in ("left", "right"):
        pairs = pairs.join(contents.toDF(f"{side}_id", side), f"{side}_id")
    return pairs.select("left", "right")


def _text_bytes(blocks: pa.Array) -> np.ndarray:
    sizes = pc.binary_length(blocks.flatten().field("text")).to_numpy()
    return RaggedArray(
        sizes, lengths_to_offsets(blocks.value_lengths().to_numpy())
    ).sums()


def _compare_tiles(
    tiles: pa.RecordBatch, prefix_filter: PrefixFilter, thinned: bool
) -> pa.RecordBatch:
    sides = pa.concat_arrays([tiles["left"], tiles["right"]])
    members = sides.flatten()
    offsets = lengths_to_offsets(sides.value_lengths().to_numpy()).tolist()
    profiles = prefix_filter.profile(members.field("text"))
    results = []
    for left, right in enumerate(range(len(tiles), len(sides))):
        blocks = (profiles.rows(offsets[i], offsets[i + 1]) for i in (left, right))
        pairs = prefix_filter.compare(*blocks)
        pairs = pairs._replace(a=pairs.a + offsets[left], b=pairs.b + offsets[right])
        results.append(_to_star_edges(pairs, len(members)) if thinned else pairs)
    a, b, *result_columns = map(np.concatenate, zip(*results))
    nodes = members.field("node")
    return pa.record_batch(
        [nodes.take(a), nodes.take(b), *result_columns], CandidatePairs._fields
    )


def _to_star_edges(pairs: CandidatePairs, num_nodes: int) -> CandidatePairs:
    """Connect each node to the minimum node in its component, with ``similarity`` set to NaN."""
    roots = label_local_components(
        pairs.a[pairs.linked], pairs.b[pairs.linked], num_nodes
    )
    leaves = np.flatnonzero(roots != np.arange(num_nodes))
    similarity = np.full(len(leaves), np.nan)
    linked = np.ones(len(leaves), bool)
    return CandidatePairs(roots[leaves], leaves, similarity, linked)
