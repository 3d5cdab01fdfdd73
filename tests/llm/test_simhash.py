"""Test SimHash fingerprints, multi-index search and connected components against an all-pairs reference."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from presslake.llm import queries
from presslake.llm.components import EDGE_SCHEMA, connected_components
from presslake.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    plan_segments,
)
from presslake.sources.tables import create_local_dataframe
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_parquet_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, distance):
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


@pytest.mark.parametrize("distance", range(12))
def test_segments_cover_all_pairs_within_distance(distance):
    segments = plan_segments(distance)
    assert sum(segment.radius + 1 for segment in segments) == distance + 1
    bits = [bit for shift, width, _ in segments for bit in range(shift, shift + width)]
    assert len(bits) == len(set(bits)) and max(bits) < 64


@pytest.mark.parametrize(
    ("distance", "cell_entries"), [(4, 8192), (4, 6), (7, 100), (1, 50)]
)
def test_hamming_edge_components_match_reference(spark, distance, cell_entries):
    rng, values = random.Random(distance), {0, 2**64 - 1, 2**63}
    for _ in range(300):
        base = rng.getrandbits(64)
        values |= {
            base,
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([distance, distance + 1]))
            ),
        }
    values = sorted(
        values | {sum(1 << bit for bit in rng.sample(range(22), 6)) for _ in range(300)}
    )
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    edges_df = find_hamming_edges(
        create_local_dataframe(spark, enumerate(signed), "node long, fingerprint long"),
        distance,
        cell_entries,
    )
    component_ids = dict(connected_components(edges_df).collect())
    assert [
        component_ids.get(node, node) for node in range(len(values))
    ] == reference_connected_components(values, distance)


def test_dense_cluster_yields_only_spanning_forest_edges(spark):
    fingerprints_df = spark.range(2048).select(
        col("id").alias("node"), col("id").alias("fingerprint")
    )
    assert find_hamming_edges(fingerprints_df, 4).count() == 2047


def test_graph_contraction_handles_long_chains_and_stars(spark):
    edges = (
        [(n, n + 1) for n in range(-50, 250)]
        + [(1000, n) for n in range(900, 1000)]
        + [(2000, 2000), (3001, 3000)] * 2
    )
    expected = dict.fromkeys(range(-50, 251), -50) | dict.fromkeys(
        range(900, 1001), 900
    )
    actual = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA), max_links_per_task=60
    ).collect()
    assert sorted(actual) == sorted(
        (expected | {2000: 2000, 3000: 3000, 3001: 3000}).items()
    )


def test_fingerprints_and_groups_for_edge_case_texts(spark):
    article = generate_text(1, 3000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É",
        "é",
        "a b c",
        "a\tb  c",
        "a\xa0b c",
        article,
        article + " more",
        generate_text(2, 70_000),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    rows = collect_sorted_by_id(find_near_duplicate_groups(documents(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        7,
        9,
        10,
        10,
        12,
    ]


def test_deduplication_keeps_one_doc_id_per_group_and_preserves_columns(spark):
    rows = [
        (5, "same words"),
        (3, "Same words"),
        (3, "Same words"),
        (None, "same words"),
        (9, "other words"),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("fingerprint", "component_id", "id", "node")
    }
    deduplicated_rows = drop_near_duplicates(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
            conflicting_columns
        )
    ).collect()
    assert sorted((row.doc_id or 0, row.component_id) for row in deduplicated_rows) == [
        (0, "mine"),
        (3, "mine"),
        (3, "mine"),
        (9, "mine"),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_all_pairs_reference(spark, small_dir):
    rows = sorted(
        read_parquet_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", rows[root_index]["doc_id"])
        for row, fingerprint, root_index in zip(
            rows, fingerprints, reference_connected_components(fingerprints, 4)
        )
    ]
    assert (
        list(
            map(tuple, collect_sorted_by_id(queries.near_duplicates(spark, small_dir)))
        )
        == expected
    )
