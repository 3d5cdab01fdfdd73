"""Mix sources to target weights, in fixed-length blocks distributed across output shards.

Each source's documents are packed end to end and split into numbered blocks. Every output shard
samples how many slots each source fills. A source's n-th slot overall gets the block that a
pseudorandom permutation assigns to n, with a new permutation for each epoch, and a join on the block
number fetches it. Only sizes are shuffled until the last step, never the text itself.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from presslake.errors import InvalidInputError
from presslake.llm.arrays import expand_counts
from presslake.llm.draws import permuted, sample_shard_counts
from presslake.llm.staging import materialise
from presslake.operators.ordering import with_running_sums
from presslake.sources.tables import create_local_dataframe

BLOCK_TOKENS = 1024
SHARD_BLOCKS = 4096
MAX_EPOCHS = 3
MAX_SOURCES = 100_000
SHARDS_PER_TASK = 256

# Rows are keyed by two 64-bit hashes of their id, source and text, so ids may be null or duplicated.
ROW_KEY = ["row_key", "row_check"]
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def whitespace_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for mixing `documents`.

    `sources` holds each source's `source_size` and `target`. `packed` holds each document's `size`
    and its `offset` within its source. Each row of `segments` maps `length` tokens of a document,
    starting at `first_token`, to `position` in the output block at `slot` of `shard`.
    """

    documents: DataFrame
    tokenize: Callable[[Column], Column]
    sources: DataFrame
    packed: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's doc_id, size, source_size, target, tokens `taken` over all epochs, and source."""
        join_keys = ["source_number", "offset", "size"]
        sampled = self.segments.groupBy(*join_keys).agg(F.sum("length").alias("taken"))
        rows = (
            self.packed.join(sampled, join_keys, "left")
            .fillna(0, ["taken"])
            .join(self.sources, "source_number")
        )
        return rows.select("doc_id", "size", "source_size", "target", "taken", "source")

    def filled_segments(self) -> DataFrame:
        """Return the output segments as (shard, slot, position, source, doc_id, tokens).

        Each text is shuffled and tokenised once, regardless of how many blocks and epochs use it.
        """
        slices = collect_list(
            struct("shard", "slot", "position", "first_token", "length")
        )
        doc_slices = self.segments.groupBy(*ROW_KEY, "offset").agg(slices.alias("cuts"))
        texts = self.documents.dropDuplicates(ROW_KEY).join(doc_slices, ROW_KEY)
        texts = texts.select(
            "source",
            "doc_id",
            "cuts",
            explode(array(self.tokenize(col("text")))).alias("all"),
        )
        segments = transform(
            "cuts",
            lambda segment: segment.withField(
                "tokens", F.slice("all", segment.first_token + 1, segment.length)
            ),
        )
        exploded = texts.select("source", "doc_id", inline(segments))
        return exploded.select(
            "shard", "slot", "position", "source", "doc_id", "tokens"
        )

    def blocks(self) -> DataFrame:
        """Return the assembled output blocks as (shard, slot, source, tokens)."""
        ordered = sort_array(collect_list(struct("position", "tokens")))
        return (
            self.filled_segments()
            .groupBy("shard", "slot", "source")
            .agg(flatten(ordered.tokens).alias("tokens"))
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    total_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    block_tokens: int = BLOCK_TOKENS,
    shard_blocks: int = SHARD_BLOCKS,
    tokenize: Callable[[Column], Column] = whitespace_words,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Plan a mix that allocates `total_tokens` (by default the input's token count) to sources by weight.

    `weights` maps a source to its weight, 0 if absent, or is a function of the list of sources in
    code point order. Each source contributes its target to the nearest token, and no token is sampled
    more than `max_epochs` times. Partial blocks occur only at the end of an epoch or of a source's quota.

    Null is treated as a separate source and sorted last. Null and empty texts have size 0, and duplicate
    rows are separate documents. Other columns are ignored. The same rows and seed give the same mix
    under any partitioning. Raises `InvalidInputError` if there are more than `MAX_SOURCES` sources.
    """
    spark = documents.sparkSession
    rows = documents.select(
        documents[id_column].alias("doc_id"),
        documents[source_column].cast("string").alias("source"),
        coalesce(documents[text_column], lit("")).alias("text"),
    )
    hash_inputs = [to_json(struct("doc_id", "source")), "text"]
    rows = rows.withColumns(
        {name: xxhash64(lit(name), *hash_inputs) for name in ROW_KEY}
    )
    doc_sizes = materialise(
        rows.withColumn("size", size(tokenize(col("text"))).cast("long")).drop("text"),
        "sizes",
    )

    names, sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(
        sizes,
        source_weights,
        sum(sizes) if total_tokens is None else total_tokens,
        max_epochs,
    )
    source_rows = zip(range(len(names)), names, sizes, map(float, targets), strict=True)
    sources = broadcast(
        create_local_dataframe(
            spark,
            source_rows,
            "source_number long, source string, source_size long, target double",
        )
    )

    joined = doc_sizes.join(sources, doc_sizes["source"].eqNullSafe(sources["source"]))
    packed = _pack_documents(
        joined.select("source_number", "doc_id", "size", *ROW_KEY), seed
    )
    slots = _assign_slots(
        spark,
        sizes,
        [round(target) for target in targets],
        block_tokens,
        shard_blocks,
        seed,
    )
    return Mixture(
        rows, tokenize, sources, packed, _build_segments(packed, slots, block_tokens)
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: int, max_epochs: int
) -> list[Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if len(weights) != len(sizes) or any(
        not 0 <= weight < float("inf") for weight in weights
    ):
        raise InvalidInputError("Every source needs one finite weight of 0 or more.")
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    budget = Fraction(total)
    remaining_weight = sum(weights)
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise InvalidInputError(
            f"There are more than {MAX_SOURCES:,} sources; group them before mixing."
        )
    names = sorted(sizes, key=lambda name: (name is None, name))
    return names, [sizes[name] for name in names]


def _pack_documents(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Assign each source's documents contiguous offsets in a seeded order, without moving a source to one task."""
    sort_keys = [xxhash64(lit(seed), "row_key"), col("row_check")]
    cumulative = with_running_sums(
        doc_sizes, ["source_number"], sort_keys, {"size": col("size")}
    )
    return materialise(
        cumulative.select(
            *doc_sizes.columns, (col("running_size") - col("size")).alias("offset")
        ),
        "packed",
    )


def _assign_slots(
    spark: SparkSession,
    sizes: list[int],
    quotas: list[int],
    block_tokens: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return one row per shard slot with its source, its block and the number of tokens to read from it."""
    sizes = np.maximum(np.array(sizes, np.int64), 1)
    quotas = np.array(quotas, np.int64)
    draws = quotas // sizes * -(-sizes // block_tokens) + -(
        -(quotas % sizes) // block_tokens
    )
    num_shards = -(-int(draws.sum()) // shard_blocks)
    num_partitions = max(
        min(num_shards, spark.sparkContext.defaultParallelism),
        1 + num_shards // SHARDS_PER_TASK,
    )
    fill_shards = partial(
        _fill_shards, sizes, quotas, draws, block_tokens, shard_blocks, seed
    )
    shards = spark.range(0, num_shards, numPartitions=num_partitions)
    return shards.mapInArrow(
        fill_shards,
        "shard long, slot long, source_number long, block long, wanted long",
    )


def _fill_shards(
    sizes: np.ndarray,
    quotas: np.ndarray,
    draws: np.ndarray,
    block_tokens: int,
    shard_blocks: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        offsets, counts = sample_shard_counts(draws, shard_blocks, shard, seed)
        source, draw_index = expand_counts(counts)
        epoch, block = np.divmod(
            offsets[source] + draw_index, -(-sizes[source] // block_tokens)
        )
        token_limit = np.minimum(
            block_tokens, quotas[source] - epoch * sizes[source] - block * block_tokens
        )
        # Keep a source's partial block last in each epoch, so the number of tokens already consumed is known.
        full_blocks = sizes[source] // block_tokens
        is_full = block < full_blocks
        block[is_full] = permuted(
            block[is_full], full_blocks[is_full], seed, source[is_full], epoch[is_full]
        )
        slot_columns = {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([seed, shard]).permutation(len(source)),
        }
        yield pa.record_batch(
            {
                **slot_columns,
                "source_number": source,
                "block": block,
                "wanted": token_limit,
            }
        )


def _build_segments(
    packed: DataFrame, slots: DataFrame, block_tokens: int
) -> DataFrame:
    """Split documents at block boundaries and join the segments to the slots assigned those blocks."""
    block_ids = expr(
        f"sequence(offset div {block_tokens}, (offset + size - 1) div {block_tokens})"
    )
    doc_blocks = packed.filter(col("size") > 0).withColumn("block", explode(block_ids))
    block_start = col("block") * block_tokens
    start = greatest("offset", block_start)
    end = least(col("offset") + col("size"), block_start + col("wanted"))
    slice_columns = {
        "position": start - block_start,
        "first_token": start - col("offset"),
        "length": end - start,
    }
    # Force a sort-merge join: the optimizer underestimates `slots` from the shard count and would broadcast it.
    joined = doc_blocks.join(slots.hint("merge"), ["source_number", "block"])
    return joined.withColumns(slice_columns).filter(col("length") > 0).drop("wanted")
