"""Text fingerprints whose Hamming distance approximates edit distance (CGK embedding).

A random walk emits a text one character at a time. At each step, a random bit keyed by the step
and the character decides whether the walk advances or repeats the character. All texts use the
same random bits, so two walks misaligned by an edit soon resynchronize and emit the same output
from then on: k edits give a Hamming distance of roughly k to k * k (Chakraborty, Goldenberg and
Koucký, 2016).

A fingerprint takes a 4-bit sample at several positions of several walks. Texts that match on a
full band of samples become candidate pairs, which are then verified with the exact edit distance
(Zhang and Zhang, 2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.llm.batches import (
    WorkerCachedBroadcast,
    limit_arrow_batch_size,
    chunk_text_batches,
    text_of,
    with_struct_fields,
)
from marketlake.llm.hashing import combine_hashes, mix64
from marketlake.llm.ragged import RaggedArray, lengths_to_offsets
from marketlake.llm.staging import scratch_tables
from marketlake.operators.frames import join_null_safe, with_group_totals
from marketlake.operators.graph import connected_components
from marketlake.session import checkpoint

NUM_WALKS = 4
SAMPLES_PER_WALK = 64
FINGERPRINT_DIGITS = NUM_WALKS * SAMPLES_PER_WALK
# Near-duplicates may match on fewer than half of their samples, so wide bands would miss them.
BAND_DIGITS = 5
MAX_EDIT_RATIO = 0.1
SHORT_TEXT_EDITS = 8

_RANDOM_WALK_STEPS = 1024
_BLOCK_SIZE = 64
_PADDING = 255
_BLOCK_TEXTS = 256
_CHUNK_BYTES = 6 * 2**20
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


class EditEmbedding:
    """The random-walk transition table and sample positions for a ``seed`` (just over 1 MB)."""

    def __init__(self, seed: int = 0):
        self._next_step = _build_transition_table(2 * seed)
        self._places = _generate_sample_positions(2 * seed + 1)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        symbols = _encode_padded_symbols(texts)
        walks = zip(self.repetitions(symbols), np.split(self._places, NUM_WALKS))
        digits = np.hstack(
            [_sample_walks(symbols, counts, positions) for counts, positions in walks]
        )
        rows = RaggedArray(
            _HEX_DIGITS[digits].ravel(), np.arange(len(texts) + 1) * FINGERPRINT_DIGITS
        )
        return rows.to_binary().cast(pa.string())

    def repetitions(self, symbols: RaggedArray) -> np.ndarray:
        """Count how many times each walk emits each symbol, vectorized over all texts and walks."""
        blocks = symbols.values.reshape(-1, _BLOCK_SIZE)
        longest_first = np.argsort(-symbols.lengths)
        first_blocks = symbols.offsets[longest_first] // _BLOCK_SIZE
        lengths = symbols.lengths[longest_first]
        emit_counts = np.zeros((NUM_WALKS, *blocks.shape), np.uint8)
        starts = (
            np.arange(NUM_WALKS, dtype=np.int32) * (_RANDOM_WALK_STEPS // NUM_WALKS)
            << 8
        )
        state = np.repeat(starts[:, None], len(symbols), axis=1)
        transition = self._next_step.take
        for block in range(lengths.max(initial=0) // _BLOCK_SIZE):
            rows = first_blocks[lengths > block * _BLOCK_SIZE] + block
            steps = np.empty((_BLOCK_SIZE + 1, NUM_WALKS, len(rows)), np.int32)
            steps[0] = state[:, : len(rows)]
            symbols_by_position = blocks[rows].T.astype(np.int32, "C")
            for prev_state, symbol, state in zip(steps, symbols_by_position, steps[1:]):
                transition(prev_state + symbol, None, state, "clip")
            step_counts = (np.diff(steps, axis=0) >> 8).astype(np.uint8)
            emit_counts[:, rows] = step_counts.transpose(1, 2, 0)
        return emit_counts.reshape(NUM_WALKS, -1)


def with_fingerprints(
    docs: DataFrame, columns: dict[str, str] | None = None, seed: int = 0
) -> DataFrame:
    """Add a ``fingerprint`` of ``FINGERPRINT_DIGITS`` hex digits sampled uniformly from ``text``.

    Pass ``columns`` to map other output column names to input text columns. For a given ``seed``,
    identical texts (and so duplicate rows) get identical fingerprints. Null text is treated as an
    empty string, and empty input returns an empty DataFrame. Does not trigger a shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    embedding_bc = WorkerCachedBroadcast(docs.sparkSession, EditEmbedding(seed))
    columns = columns or {"fingerprint": "text"}
    names = list(columns)

    # The longest text in a chunk determines the step count, so process all columns in one pass.
    @F.arrow_udf(StructType([StructField(name, StringType()) for name in names]))
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches(
            [pa.record_batch({"text": texts.flatten()})], _CHUNK_BYTES
        )
        results = pa.concat_arrays(
            [embedding_bc.value.fingerprints(chunk["text"]) for chunk in chunks]
        )
        by_column = np.arange(len(results)).reshape(-1, len(names)).T
        return pa.StructArray.from_arrays(
            [results.take(indices) for indices in by_column], names
        )

    return with_struct_fields(
        docs, compute_fingerprints(F.array(*map(text_of, columns.values())))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of positions (0 to 1) at which the walks over two texts match."""

    def add_mismatches(acc: Column, start: Column) -> Column:
        x, y = (
            F.conv(F.substr(fp, start, F.lit(8)), 16, 10).cast("long")
            for fp in (left, right)
        )
        # Adding 7 to the low three bits of a digit carries into the fourth unless all are 0.
        carries = x.bitwiseXOR(y).bitwiseAND(0x77777777) + 0x77777777
        return acc + F.bit_count(
            carries.bitwiseOR(x.bitwiseXOR(y)).bitwiseAND(0x88888888)
        )

    starts = F.sequence(F.lit(1), F.lit(FINGERPRINT_DIGITS), F.lit(8))
    # Correct for hash collisions: 1 in 16 differing samples produces the same digit.
    mismatch_rate = F.aggregate(starts, F.lit(0), add_mismatches) / (
        FINGERPRINT_DIGITS * 15 / 16
    )
    return F.greatest(1 - mismatch_rate, F.lit(0.0))


def band_keys(fingerprint: Column | str, digits: int = BAND_DIGITS) -> Column:
    """Return an array of LSH keys, one hash per band of ``digits`` samples from the same walk."""
    offsets = range(1, SAMPLES_PER_WALK - digits + 2, digits)
    starts = [
        walk * SAMPLES_PER_WALK + offset
        for walk in range(NUM_WALKS)
        for offset in offsets
    ]
    return F.array(
        *[
            F.xxhash64(F.lit(pos), F.substring(fingerprint, pos, digits))
            for pos in starts
        ]
    )


def is_within_edit_distance(
    one: Column, other: Column, max_edits: int | None = None
) -> Column:
    """Check whether the Levenshtein distance between two texts is at most ``max_edits``.

    The limit defaults to ``MAX_EDIT_RATIO`` of the longer text's length. Short texts are allowed up
    to ``SHORT_TEXT_EDITS``, capped at a quarter of that length so that unrelated words don't match.
    """
    max_length = F.greatest(F.length(one), F.length(other))
    default_limit = F.greatest(
        max_length * MAX_EDIT_RATIO, F.least(max_length / 4, F.lit(SHORT_TEXT_EDITS))
    )
    limit = default_limit if max_edits is None else F.lit(max_edits)
    return F.call_function("levenshtein", one, other, limit.cast("int")) >= 0


def is_near_duplicate(
    one: tuple[str, str], other: tuple[str, str], max_edits: int | None = None
) -> Column:
    """Check whether two (text, fingerprint) column pairs share a band and meet the edit limit."""
    shares_band = F.arrays_overlap(band_keys(one[1]), band_keys(other[1]))
    return shares_band & is_within_edit_distance(
        text_of(one[0]), text_of(other[0]), max_edits
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int | None = None,
    band_digits: int = BAND_DIGITS,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Two texts match if they share a band and pass ``is_within_edit_distance``. There are no false
    positives, but a match can be missed if many separate edits are spread across the text. Each
    text is first compared with the leader (minimum node) of each of its buckets, which connects a
    group of near-duplicates in linear time. Texts that remain unconnected are then compared with
    the rest of their bucket in blocks.

    Null text is treated as an empty string, and identical texts always match. ``class_id`` is null
    only if every id in the cluster is null. Empty input returns an empty DataFrame.
    """
    rows = docs.select("doc_id", text_of().alias("text")).withColumn(
        "node", F.sha2("text", 256)
    )
    is_match = is_within_edit_distance(F.col("x.text"), F.col("y.text"), max_edits)
    with scratch_tables(docs.sparkSession) as store:

        def assign_components(members: DataFrame, edges: DataFrame) -> DataFrame:
            joined = members.join(
                connected_components(edges.toDF("a", "b")), "node", "left"
            )
            return store(
                joined.withColumn("component", F.coalesce("component", "node"))
            )

        fingerprinted = with_fingerprints(rows.drop("doc_id").distinct(), seed=seed)
        bands = band_keys("fingerprint", band_digits).alias("bands")
        nodes = store(fingerprinted.select("node", "text", bands))
        buckets = nodes.select("node", F.explode("bands").alias("band"))
        edges = store(_find_leader_edges(buckets, nodes, is_match))
        cross_edges = store(
            _find_cross_component_edges(
                assign_components(buckets, edges), nodes, is_match
            )
        )
        labeled = assign_components(rows.drop("text"), edges.union(cross_edges))
        clusters = with_group_totals(
            labeled, ["component"], F.min("doc_id").alias("class_id")
        )
        return checkpoint(clusters.select("doc_id", "class_id"))


def _find_leader_edges(
    buckets: DataFrame, nodes: DataFrame, is_match: Column
) -> DataFrame:
    with_leader = with_group_totals(buckets, ["band"], F.min("node").alias("leader"))
    candidates = (
        with_leader.filter("leader != node")
        .drop("band")
        .distinct()
        .join(nodes, "node")
        .alias("x")
    )
    matches = candidates.join(nodes.alias("y"), F.expr("x.leader = y.node") & is_match)
    return matches.select("x.leader", "x.node")


def _find_cross_component_edges(
    buckets: DataFrame, nodes: DataFrame, is_match: Column
) -> DataFrame:
    """Compare nodes outside a bucket's largest (``main``) component with its other components.

    Each pair is verified only in the first band it shares, and only matching pairs produce rows.
    """
    components = buckets.groupBy("band", "component").count().groupBy("band")
    mixed_buckets = components.agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.ceil(F.sum("count") / _BLOCK_TEXTS).alias("blocks"),
        F.count("*").alias("components"),
    ).filter("components > 1")
    members = join_null_safe(buckets, mixed_buckets, ["band"]).join(nodes, "node")
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    x = members.filter("component != main").withColumn("block", block_ids).alias("x")
    y = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).alias("y")
    should_compare = (
        "x.component != y.component AND (y.component = y.main OR x.node < y.node) "
        "AND get(array_intersect(x.bands, y.bands), 0) = band"
    )
    matches = x.join(y, ["band", "block"]).filter(
        F.when(F.expr(should_compare), is_match)
    )
    return matches.select(
        F.col("x.component").alias("a"), F.col("y.component").alias("b")
    ).distinct()


def _build_transition_table(seed: int) -> np.ndarray:
    """Map ``256 * step + symbol`` to 256 times the step at which the next symbol is reached."""
    advances = (
        mix64(np.arange(_RANDOM_WALK_STEPS * 256), seed) & np.uint64(1)
    ).reshape(-1, 256) == 1
    steps = np.where(
        np.tile(advances, (2, 1)), np.arange(2 * _RANDOM_WALK_STEPS)[:, None], 2**20
    )
    next_steps = np.minimum.accumulate(steps[::-1])[::-1][:_RANDOM_WALK_STEPS] + 1
    next_steps[:, _PADDING] = np.arange(_RANDOM_WALK_STEPS)
    return (next_steps % _RANDOM_WALK_STEPS << 8).astype(np.int32).ravel()


def _generate_sample_positions(seed: int) -> np.ndarray:
    """Generate ascending candidate positions per sample. A walk uses the last one it reaches.

    As in jump consistent hashing, the selected position is uniform over a walk of any length. Two
    walks select the same position unless the longer one selects one past the end of the shorter.
    """
    positions = [np.zeros(FINGERPRINT_DIGITS)]
    while positions[-1].min() < 2**40:
        draws = mix64(
            np.arange(FINGERPRINT_DIGITS) + FINGERPRINT_DIGITS * len(positions), seed
        ) >> np.uint64(11)
        positions.append(
            np.minimum(np.floor((positions[-1] + 1) * 2**53 / (draws + 1)), 2**40)
        )
    return np.stack(positions, axis=1).astype(np.int64)


def _encode_padded_symbols(texts: pa.Array) -> RaggedArray:
    """Encode each character as one byte, hashing non-ASCII characters.

    Each text is padded to a block boundary and always gets at least one padding byte.
    """
    code_points = RaggedArray.of_code_points(texts.to_pylist())
    symbols = code_points.values.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points.values >= 128)
    symbols[non_ascii] = 128 + mix64(code_points.values[non_ascii]) % np.uint64(
        _PADDING - 128
    )
    pad_lengths = _BLOCK_SIZE - code_points.lengths % _BLOCK_SIZE
    padded = np.insert(
        symbols, np.repeat(code_points.offsets[1:], pad_lengths), _PADDING
    )
    return RaggedArray(padded, lengths_to_offsets(code_points.lengths + pad_lengths))


def _sample_walks(
    symbols: RaggedArray, repetitions: np.ndarray, sample_positions: np.ndarray
) -> np.ndarray:
    """Return a 4-bit hash of the selected position and its emitted symbol, per text and sample."""
    output_offsets = lengths_to_offsets(repetitions)
    bounds = output_offsets[symbols.offsets]
    last_positions = np.maximum(np.diff(bounds) - 1, 0)
    positions = np.stack(
        [
            row[np.searchsorted(row, last_positions, "right") - 1]
            for row in sample_positions
        ],
        axis=1,
    )
    symbol_indices = (
        np.searchsorted(output_offsets, bounds[:-1, None] + positions, "right") - 1
    )
    emitted = symbols.values[np.minimum(symbol_indices, symbols.offsets[1:, None] - 1)]
    samples = combine_hashes(
        mix64(positions), emitted + 256 * np.arange(len(sample_positions))
    )
    return (samples >> np.uint64(60)).astype(np.uint8)
