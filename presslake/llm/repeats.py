"""Suffix-array deduplication: remove every byte window that occurs more than once in a corpus.

The algorithm searches for unique windows. Each belongs to exactly one document, so results never
fan out to the many documents that share a common passage; all other windows are duplicates.

1. Texts are split into segments such that identical windows always fall in segments with the same anchor.
2. A segment whose anchor occurs only once in the corpus has no duplicates and needs no further work.
3. The remaining segments are deduplicated and sharded by anchor. Each shard's suffix array and
   longest common prefix (LCP) array identify its duplicate windows.
4. Segments of a hot anchor, one too large for a single shard, are reprocessed with longer anchors.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from presslake.llm.anchors import iter_anchored_segments
from presslake.llm.arrays import (
    iter_byte_values,
    expand_counts,
    flatten_bytes,
    find_run_starts,
)
from presslake.llm.staging import materialise
from presslake.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from presslake.operators.sizing import materialise_and_broadcast_if_small

WINDOW_BYTES = 200
SHARD_BYTES = 512 * 1024

# Rows are keyed by two 64-bit hashes of their id and text, so ids may be of any type, null or duplicated.
OWNER_KEY = ["owner", "owner_check"]
RANGE_COLUMNS = [*OWNER_KEY, "start", "windows"]
RANGE_SCHEMA = "owner long, owner_check long, start long, windows long"


def remove_duplicate_substrings(
    documents: DataFrame,
    *,
    window: int = WINDOW_BYTES,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add `removed`, the maximal duplicate byte ranges [start, end), and `kept`, the remaining bytes.

    A byte is removed if it is part of `window` consecutive UTF-8 bytes that also occur at another
    position in the input, in the same text or another. All occurrences are removed. With
    `whole_characters` the ranges expand to character boundaries, so that `kept` is valid UTF-8.

    Every input row yields one row. Null text is treated as empty, and text shorter than `window` is
    unchanged. Identical rows count as duplicates of each other. Existing `removed` or `kept` columns
    are replaced. Task memory is bounded at about 100 times `shard_bytes`, which does not affect the result.
    """
    content = coalesce(documents[text_column], lit("")).cast("binary")
    hash_inputs = [documents[id_column], documents[id_column].isNull(), content]
    owner_key = [xxhash64(lit(name), *hash_inputs).alias(name) for name in OWNER_KEY]
    texts = documents.select(
        *owner_key, lit(0).cast("long").alias("start"), content.alias("bytes")
    )
    texts = texts.filter(length("bytes") >= window).withColumn(
        "copies", lit(1).cast("long")
    )

    ranges = reduce(
        DataFrame.unionByName, _find_unique_windows(texts, window, shard_bytes)
    )
    unique_ranges = ranges.groupBy(*OWNER_KEY).agg(
        sort_array(collect_list(array("start", "windows"))).alias("ranges")
    )
    unique_ranges = materialise(unique_ranges, "single-windows")
    result = _remove_duplicate_spans(
        documents[text_column], unique_ranges["ranges"], window, whole_characters
    )
    joined = documents.join(
        unique_ranges,
        [
            key == unique_ranges[name]
            for key, name in zip(owner_key, OWNER_KEY, strict=True)
        ],
        "left",
    )
    passthrough = documents.drop("removed", "kept")
    return joined.select(
        passthrough["*"],
        result["removed"].alias("removed"),
        result["kept"].alias("kept"),
    )


def _find_unique_windows(
    texts: DataFrame, window: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ranges whose union covers exactly the windows that occur once."""
    for anchor_bytes in sorted({max(1, window // 4), max(1, window * 7 // 8), window}):
        segments = materialise(_segment_texts(texts, window, anchor_bytes), "pieces")
        yield segments.filter(col("anchor").isNull()).select(*RANGE_COLUMNS)

        # The location is only used for segments that occur once, where min() returns that row's value.
        location_aggs = (F.min(name).alias(name) for name in RANGE_COLUMNS)
        candidates = segments.filter(col("anchor").isNotNull()).groupBy(
            "anchor", "bytes"
        )
        candidates = materialise(
            candidates.agg(F.sum("copies").alias("copies"), *location_aggs),
            "shared-pieces",
        )
        total_bytes = F.sum(col("windows") + window)
        num_shards = 1 + (candidates.agg(total_bytes).first()[0] or 0) // shard_bytes

        # An anchor as long as the window identifies a single string, so it needs no further splitting.
        is_hot = (col("size") > shard_bytes) & lit(anchor_bytes < window)
        hot_anchors = materialise_and_broadcast_if_small(
            candidates.groupBy("anchor")
            .agg(total_bytes.alias("size"))
            .filter(is_hot)
            .select("anchor")
        )
        sharded = candidates.join(hot_anchors, "anchor", "left_anti").withColumn(
            "shard", pmod("anchor", lit(num_shards))
        )
        yield sharded.groupBy("shard").applyInArrow(
            lambda shard: _find_unique_ranges_in_shard(shard, window), RANGE_SCHEMA
        )
        if hot_anchors.isEmpty():
            return
        texts = candidates.join(hot_anchors, "anchor", "left_semi").drop(
            "anchor", "windows"
        )


def _segment_texts(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split `texts` into segments, with null anchor and bytes for those that cannot contain duplicates."""
    texts = texts.withColumn("address", xxhash64("owner", "start"))
    list_anchors = partial(_list_anchors, window=window, anchor_bytes=anchor_bytes)
    unique_anchors = (
        texts.select("address", "bytes", "copies")
        .mapInArrow(list_anchors, "anchor long, address long, places long")
        .groupBy("anchor")
        .agg(F.sum("places").alias("places"), F.min("address").alias("address"))
        .filter(col("places") == 1)
        .groupBy("address")
        .agg(collect_list("anchor").alias("lone_anchors"))
    )
    segment_batches = partial(
        _segment_batches, window=window, anchor_bytes=anchor_bytes
    )
    joined = texts.join(unique_anchors.hint("shuffle_hash"), "address", "left")
    return joined.mapInArrow(
        segment_batches, f"{RANGE_SCHEMA}, copies long, anchor long, bytes binary"
    )


def _list_anchors(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if chunks := list(
            iter_anchored_segments(*flatten_bytes(batch["bytes"]), window, anchor_bytes)
        ):
            row, _, _, anchor, occurrences = map(
                np.concatenate, zip(*chunks, strict=True)
            )
            occurrences = occurrences * batch["copies"].to_numpy()[row]
            yield pa.record_batch(
                {
                    "anchor": anchor,
                    "address": batch["address"].take(row),
                    "places": occurrences,
                }
            )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        unique_anchors = np.sort(batch["lone_anchors"].flatten().to_numpy())
        for row, start, windows, anchor, _ in iter_anchored_segments(
            data, offsets, window, anchor_bytes
        ):
            is_unique = np.searchsorted(
                unique_anchors, anchor, "right"
            ) > np.searchsorted(unique_anchors, anchor)
            run_starts = find_run_starts(row, is_unique, np.cumsum(~is_unique))
            row = row[run_starts]
            start = start[run_starts]
            windows = np.add.reduceat(windows, run_starts)
            is_unique = is_unique[run_starts]
            slices = zip(
                (offsets[row] + start).tolist(),
                (windows + window - 1).tolist(),
                is_unique.tolist(),
                strict=True,
            )
            content = [
                None if unique else data[offset : offset + size].tobytes()
                for offset, size, unique in slices
            ]
            yield pa.record_batch(
                {
                    **_to_document_ranges(batch, row, start, windows),
                    "copies": batch["copies"].take(row),
                    "anchor": pa.array(anchor[run_starts], mask=is_unique),
                    "bytes": pa.array(content, pa.binary()),
                }
            )


def _find_unique_ranges_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the ranges of windows that are unique within the shard and whose segment occurs only once."""
    # Skip anchors whose segments are all duplicated: their windows cannot be unique or match a unique candidate.
    anchors = shard["anchor"].to_numpy()
    shard = shard.filter(np.isin(anchors, anchors[shard["copies"].to_numpy() == 1]))
    data, offsets = flatten_bytes(shard["bytes"])
    # Shift byte values by 2 to reserve 1 as the segment separator and 0 as the terminating sentinel.
    text = np.pad(np.insert(data.astype(np.uint16) + 2, offsets[1:], 1), (0, 1))
    previous, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    is_duplicate = lcp >= window
    is_duplicate[previous[is_duplicate]] = True

    row, start = expand_counts(
        shard["windows"].to_numpy() * (shard["copies"].to_numpy() == 1)
    )
    is_unique = ~is_duplicate[offsets[row] + row + start]
    row, start = row[is_unique], start[is_unique]
    run_starts = find_run_starts(row, start - np.arange(len(start)))
    return pa.table(
        _to_document_ranges(
            shard,
            row[run_starts],
            start[run_starts],
            np.diff(run_starts, append=len(row)),
        )
    )


def _to_document_ranges(
    texts: pa.Table | pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    windows: np.ndarray,
) -> dict:
    """Convert ranges relative to rows of `texts` into ranges relative to their original documents."""
    owner_key = {name: texts[name].take(row) for name in OWNER_KEY}
    return {
        **owner_key,
        "start": texts["start"].to_numpy()[row] + start,
        "windows": windows,
    }


def _remove_duplicate_spans(
    text: Column, unique_ranges: Column, window: int, whole_characters: bool
) -> Column:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})

    @arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        removed, kept = [], []
        for content, doc_ranges in zip(
            iter_byte_values(texts), ranges.to_pylist(), strict=True
        ):
            spans = _find_duplicate_spans(
                content, doc_ranges or [], window, whole_characters
            )
            offsets = [0, *(offset for span in spans for offset in span), len(content)]
            removed.append(spans)
            kept.append(
                b"".join(
                    content[start:end]
                    for start, end in zip(offsets[::2], offsets[1::2], strict=True)
                )
            )
        columns = pa.array(removed, pa.list_(span_type)), pa.array(kept, pa.binary())
        return pa.StructArray.from_arrays(columns, ["removed", "kept"])

    return remove_spans(text, unique_ranges)


def _find_duplicate_spans(
    content: bytes, unique_ranges: list, window: int, whole_characters: bool
) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by windows outside the sorted `unique_ranges`."""
    spans, start = [], 0
    for unique_start, count in [*unique_ranges, (len(content) - window + 1, 0)]:
        if start < unique_start:
            end = unique_start + window - 1
            while whole_characters and _is_utf8_continuation(content, start):
                start -= 1
            while whole_characters and _is_utf8_continuation(content, end):
                end += 1
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end))
        start = unique_start + count
    return spans


def _is_utf8_continuation(content: bytes, position: int) -> bool:
    return position < len(content) and content[position] & 0xC0 == 0x80
