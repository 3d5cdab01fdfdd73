"""Test source mixing: token targets, shard counts, permutations and output blocks."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from presslake.errors import InvalidInputError
from presslake.llm import queries
from presslake.llm.draws import permuted, sample_shard_counts
from presslake.llm.mixing import compute_capped_targets, mix_sources
from presslake.sources.tables import create_local_dataframe
from tests.llm.samples import collect_sorted_by_id, read_parquet_rows

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, source string, text string"


def make_numbered_words(doc_id, count):
    return " ".join(f"{doc_id}:{n}" for n in range(count))


def totals(rows, value_fn):
    totals_by_source = Counter()
    for row in rows:
        totals_by_source[row.source] += value_fn(row)
    return totals_by_source


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([100, 100, 100], [5, 2, 1], 300, 3) == [
        187.5,
        75,
        37.5,
    ]
    assert compute_capped_targets([10, 100, 890], [5, 2, 1], 1000, 3) == [30, 300, 670]
    assert compute_capped_targets([0, 10, 10], [5, 0, 1], 100, 3) == [0, 0, 30]
    with pytest.raises(InvalidInputError):
        compute_capped_targets([1], [-1], 1, 3)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_selects_a_permutation(size):
    first, second = (
        permuted(np.arange(size), np.full(size, size), 42, epoch).tolist()
        for epoch in (0, 1)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first != second != sorted(first)


def test_shard_counts_approximate_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([25_000, 10_000, 5_000, 3, 0])
    offsets, counts = np.array(
        [sample_shard_counts(quotas, 100, shard, seed=1) for shard in range(401)]
    ).transpose(1, 0, 2)
    assert counts.sum(axis=1).tolist() == [100] * 400 + [3]
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert 0.5 < counts[:400, 0].var() / (100 * 0.625 * 0.375) < 5


def test_blocks_are_contiguous_and_upsample_sources_evenly(spark):
    rows = [
        (n, "big" if n % 10 else "small", make_numbered_words(n, 5 + 7 * n % 40))
        for n in range(100)
    ]
    mixture = mix_sources(
        create_local_dataframe(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA),
        {"big": 4, "small": 1},
        block_tokens=16,
        shard_blocks=10,
    )
    blocks = mixture.blocks().collect()
    usage = collect_sorted_by_id(mixture.usage())

    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert sum(len(block.tokens) != 16 for block in blocks) <= 4
    assert totals(blocks, lambda block: len(block.tokens)) == {
        row.source: round(row.target) for row in usage
    }
    token_positions = [
        [tuple(map(int, token.split(":"))) for token in block.tokens]
        for block in blocks
    ]
    for block in token_positions:
        for (doc_id, n), next_position in zip(block, block[1:]):
            assert next_position == (doc_id, n + 1) or (n + 1, next_position[1]) == (
                usage[doc_id].size,
                0,
            )
    position_counts = Counter(
        position for block in token_positions for position in block
    )
    assert {count for (doc_id, _), count in position_counts.items() if doc_id % 10} == {
        1
    }
    assert {
        count for (doc_id, _), count in position_counts.items() if not doc_id % 10
    } == {2, 3}
    assert Counter(doc_id for doc_id, _ in position_counts.elements()) == {
        row.doc_id: row.taken for row in usage if row.taken
    }


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_local_dataframe(
        spark,
        [(n, f"s{n % 3}", make_numbered_words(n, 20)) for n in range(90)],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    single_partition, multi_partition, reseeded = (
        collect_sorted_by_id(
            mix_sources(
                docs_df.repartition(num_partitions),
                queries.repeating_weights,
                block_tokens=8,
                seed=seed,
            ).usage()
        )
        for num_partitions, seed in ((1, 1), (7, 1), (1, 2))
    )
    assert single_partition == multi_partition != reseeded


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, "é", None),
        (2, "é", ""),
        (3, "Z", "a b"),
        (3, "Z", "a b"),
        (None, "a", "c\td"),
        (4, None, make_numbered_words(4, 30_000)),
    ]
    colliding_columns = {
        name: lit("mine") for name in ("size", "offset", "target", "block", "range")
    }
    mixture = mix_sources(
        create_local_dataframe(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA).withColumns(
            colliding_columns
        ),
        queries.repeating_weights,
    )
    assert Counter(tuple(row) for row in mixture.usage().collect()) == {
        (1, 0, 0, 0.0, 0, "é"): 1,
        (2, 0, 0, 0.0, 0, "é"): 1,
        (3, 2, 4, 12.0, 6, "Z"): 2,
        (None, 2, 2, 6.0, 6, "a"): 1,
        (4, 30_000, 30_000, 29_988.0, 29_988, None): 1,
    }
    assert totals(mixture.filled_segments().collect(), lambda row: len(row.tokens)) == {
        "Z": 12,
        "a": 6,
        None: 29_988,
    }


def test_handles_empty_table(spark):
    mixture = mix_sources(
        create_local_dataframe(spark, [], DOCUMENTS_WITH_SOURCE_SCHEMA), {}
    )
    assert mixture.usage().collect() == mixture.blocks().collect() == []


def test_query_meets_every_target(spark, medium_dir):
    rows = collect_sorted_by_id(queries.source_mix(spark, medium_dir))
    token_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_parquet_rows(medium_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == token_counts
    assert all(row.taken <= 3 * row.size for row in rows)
    assert totals(rows, lambda row: row.size) == {
        row.source: row.source_size for row in rows
    }

    targets = dict(sorted((row.source, row.target) for row in rows))
    assert totals(rows, lambda row: row.taken) == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(sum(token_counts.values()))
    capped_sources = {row.source for row in rows if row.target == 3 * row.source_size}
    tokens_per_weight = [
        target / (5, 2, 1)[n % 3]
        for n, (source, target) in enumerate(targets.items())
        if source not in capped_sources
    ]
    assert max(tokens_per_weight) == pytest.approx(min(tokens_per_weight))
