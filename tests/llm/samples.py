"""Synthetic text and small tables for testing the corpus operators."""

import random

import pyarrow.parquet as pq

from presslake.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba do fi gu ke la mé no pü ra si to vu wa zo 中".split()


def generate_text(seed, num_words):
    """Generate text from random synthetic words, some with non-ASCII characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, texts, num_partitions=3):
    """Create a DataFrame of documents, using each text's index as its `doc_id`."""
    return create_local_dataframe(
        spark, enumerate(texts), DOCUMENTS_SCHEMA
    ).repartition(num_partitions)


def read_parquet_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_by_id(df, id_col="doc_id"):
    """Collect a DataFrame's rows sorted by ID, asserting that the IDs are unique."""
    rows = sorted(df.collect(), key=lambda row: row[id_col])
    assert len({row[id_col] for row in rows}) == len(rows)
    return rows
