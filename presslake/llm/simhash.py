"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within a small Hamming distance must nearly match in at least one segment. Each segment
has a hash table, which a fingerprint probes with the small Hamming ball around its segment value.
Candidates are then verified on all 64 bits. No pair within the distance threshold is missed.

Each table is partitioned into cells by the segment's leading bits. A probe is routed to another cell
only when those bits are flipped; the rest of the ball is enumerated within the target cell.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from presslake.errors import InvalidInputError
from presslake.llm.arrays import iter_bounded_slices, iter_byte_values, expand_counts
from presslake.llm.components import EDGE_SCHEMA, connected_components, union_roots
from presslake.llm.lookups import salted_left_join
from presslake.llm.staging import materialise
from presslake.operators.sizing import materialise_and_broadcast_if_small

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

ENTRIES_PER_CELL = 8192
PROBES_PER_ENTRY = 32
ITEMS_PER_BATCH = 1 << 18
FILTER_BITS = 20


class Segment(NamedTuple):
    """A `width`-bit slice of a fingerprint starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: each bit is set if it is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than `shingle_words`
    words forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = (
            _compute_fingerprint(content, shingle_words)
            for content in iter_byte_values(texts)
        )
        return pa.array(np.frombuffer(b"".join(values), "<i8"))

    return fingerprint(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    cell_entries: int = ENTRIES_PER_CELL,
) -> DataFrame:
    """Return each row's integer id, `fingerprint` and `component_id` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and are deduplicated
    before the search. Rows with a null id get a null component and add no edges. Duplicate rows are
    preserved and share a component. Different texts must have different ids. Other columns are ignored.
    `cell_entries` controls task size and does not affect the result.
    """
    ids = documents[id_column].cast("long").alias("id")
    fingerprints_df = materialise(
        documents.select(ids, simhash(text_column, shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    valid_df = fingerprints_df.filter(col("id").isNotNull())
    distinct_df = materialise(
        valid_df.groupBy("fingerprint").agg(F.min("id").alias("node")),
        "distinct-fingerprints",
    )

    components_df = connected_components(
        find_hamming_edges(distinct_df, max_distance, cell_entries)
    )
    lookup_df = distinct_df.join(components_df, "node", "left")
    lookup_df = materialise(
        lookup_df.select(
            "fingerprint", coalesce("component", "node").alias("component")
        ),
        "classes",
    )
    component = when(col("id").isNotNull(), col("component")).alias("component_id")
    return salted_left_join(fingerprints_df, lookup_df, "fingerprint").select(
        col("id").alias(id_column), "fingerprint", component
    )


def drop_near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep rows with the minimum id in each near-duplicate group and rows with a null id, preserving all columns."""
    groups_df = find_near_duplicate_groups(documents, id_column=id_column, **options)
    duplicates_df = materialise_and_broadcast_if_small(
        groups_df.filter(groups_df[id_column] != groups_df["component_id"]).select(
            id_column
        )
    )
    return documents.join(
        duplicates_df, documents[id_column] == duplicates_df[id_column], "left_anti"
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, cell_entries: int = ENTRIES_PER_CELL
) -> DataFrame:
    """Return edges (node, other) connecting all `fingerprints` (fingerprint, node) within `max_distance` bits.

    Each task emits a spanning forest instead of every matching pair. Skewed cells are split into
    tiles, each with a bounded share of the cell's index entries and probes.
    """
    segments = plan_segments(max_distance)
    cell_bits = min(
        (2 * fingerprints.count() // cell_entries).bit_length(), segments[-1].width - 1
    )
    probes_df = fingerprints.select(
        "*", inline(_build_probe_routes(segments, cell_bits))
    )
    source_cell = expr("shiftrightunsigned(fingerprint, cell_shift)").bitwiseAND(
        (1 << cell_bits) - 1
    )
    probes_df = probes_df.withColumn("cell", source_cell.bitwiseXOR(col("flips")))
    # Hamming distance is symmetric, so each pair of cells only needs probing in one direction.
    probes_df = probes_df.filter(xxhash64("cell") <= xxhash64(source_cell))
    probes_df = probes_df.select(
        "segment", "cell", bit_count("flips").alias("flipped"), "fingerprint", "node"
    )

    is_entry = col("flipped") == 0
    grid_sizes_df = probes_df.groupBy("segment", "cell").agg(
        greatest(ceil(count_if(is_entry) / cell_entries), lit(1)).alias("rows"),
        ceil(count("*") / (PROBES_PER_ENTRY * cell_entries)).alias("columns"),
    )
    skewed_cells_df = materialise_and_broadcast_if_small(
        grid_sizes_df.filter(col("rows") * col("columns") > 1)
    )
    probes_df = probes_df.join(skewed_cells_df, ["segment", "cell"], "left").fillna(
        1, ["rows", "columns"]
    )

    # Replicate entries across a tile row and probes across a tile column, so each pair shares exactly one tile.
    row_salt, column_salt = (
        pmod(xxhash64("fingerprint"), col(count_column))
        for count_column in ("rows", "columns")
    )
    probes_df = probes_df.withColumn("row", explode(sequence(lit(0), col("rows") - 1)))
    probes_df = probes_df.withColumn("entry", is_entry & (col("row") == row_salt))
    tile_columns = when(col("entry"), sequence(lit(0), col("columns") - 1)).otherwise(
        array(column_salt)
    )
    probes_df = probes_df.withColumn("column", explode(tile_columns)).withColumn(
        "probe", col("column") == column_salt
    )
    tiles = probes_df.drop("rows", "columns").groupBy(
        "segment", "cell", "row", "column"
    )
    return tiles.applyInArrow(
        lambda tile: _build_spanning_forest(tile, segments, cell_bits, max_distance),
        EDGE_SCHEMA,
    ).distinct()


def plan_segments(max_distance: int) -> list[Segment]:
    """Split the 64 bits into the fewest segments (at least two) that keep each search radius at most 2.

    Two fingerprints that exceed the radius in every segment must differ by more than `max_distance`
    bits in total. Wide segments keep random collisions rare across billions of entries.
    """
    if not 0 <= max_distance < 32:
        raise InvalidInputError("max_distance must lie between 0 and 31.")
    num_segments = max(2, max_distance // 3 + 1)
    splits = zip(
        np.array_split(range(64), num_segments),
        np.array_split(range(max_distance + 1), num_segments),
        strict=True,
    )
    return [
        Segment(int(bits[0]), len(bits), len(errors) - 1)
        for bits, errors in splits
        if len(errors)
    ]


def hamming_ball(width: int, radius: int) -> list[int]:
    """Return all `width`-bit masks with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    ]


def _compute_fingerprint(content: bytes, shingle_words: int) -> bytes:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 0xFFFF):
        bits = np.unpackbits(hashes[start : start + 0xFFFF].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_probe_routes(segments: list[Segment], cell_bits: int) -> Column:
    """Build a (segment, cell_shift, flips) array covering every leading-bit flip mask within each segment's radius."""
    routes = (
        f"struct({segment_index} AS segment, {shift + width - cell_bits} AS cell_shift, {flip_mask}L AS flips)"
        for segment_index, (shift, width, radius) in enumerate(segments)
        for flip_mask in hamming_ball(cell_bits, radius)
    )
    return expr(f"array({', '.join(routes)})")


def _build_spanning_forest(
    tile: pa.Table, segments: list[Segment], cell_bits: int, max_distance: int
) -> pa.Table:
    """Connect each node with a verified match to the minimum node of its component within the tile."""
    shift, width, radius = segments[tile["segment"][0].as_py()]
    tile = tile.sort_by("node")
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    flip_counts = tile["flipped"].to_numpy()
    keys = (fingerprints >> shift & (1 << width - cell_bits) - 1).view(np.int64)
    entries = np.flatnonzero(tile["entry"].to_numpy())

    roots = np.arange(len(tile))
    for prefix_distance in range(radius + 1):
        probes = np.flatnonzero(
            tile["probe"].to_numpy() & (flip_counts == prefix_distance)
        )
        for probe, entry in _iter_candidate_pairs(
            keys,
            entries,
            probes,
            np.array(hamming_ball(width - cell_bits, radius - prefix_distance)),
        ):
            is_match = (
                np.bitwise_count(fingerprints[probe] ^ fingerprints[entry])
                <= max_distance
            )
            roots = union_roots(roots, probe[is_match], entry[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "node": tile["node"].take(non_roots),
            "other": tile["node"].take(roots[non_roots]),
        }
    )


def _iter_candidate_pairs(
    keys: np.ndarray, entries: np.ndarray, probes: np.ndarray, flip_masks: np.ndarray
) -> Iterator[tuple]:
    """Yield bounded batches of (probe, entry) indices whose keys differ by one of `flip_masks`."""
    entries = entries[np.argsort(keys[entries])]
    sorted_keys = keys[entries]
    filter_mask = (1 << FILTER_BITS) - 1
    occupied = np.zeros(filter_mask + 1, bool)
    occupied[sorted_keys & filter_mask] = True
    for batch in iter_bounded_slices(
        np.full(len(probes), len(flip_masks)), ITEMS_PER_BATCH
    ):
        lookup_keys = (keys[probes[batch], None] ^ flip_masks).ravel()
        filter_hits = np.flatnonzero(occupied[lookup_keys & filter_mask])
        candidate_probes = probes[batch][filter_hits // len(flip_masks)]
        match_starts = np.searchsorted(sorted_keys, lookup_keys[filter_hits])
        match_counts = (
            np.searchsorted(sorted_keys, lookup_keys[filter_hits], "right")
            - match_starts
        )
        for sub_batch in iter_bounded_slices(match_counts, ITEMS_PER_BATCH):
            hit_indices, offsets = expand_counts(match_counts[sub_batch])
            yield candidate_probes[sub_batch][hit_indices], entries[
                match_starts[sub_batch][hit_indices] + offsets
            ]
