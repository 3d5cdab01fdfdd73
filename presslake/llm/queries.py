"""Predefined queries that take `(spark, data_dir)` and apply each operator to a whole table."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from presslake.llm.byte_network import ByteNetwork
from presslake.llm.decontamination import count_overlap_words, with_benchmark_overlap
from presslake.llm.html_text import with_main_text
from presslake.llm.mixing import mix_sources
from presslake.llm.quality import fit_quality_network, with_quality_score
from presslake.llm.repeats import remove_duplicate_substrings
from presslake.llm.simhash import find_near_duplicate_groups
from presslake.llm.token_counts import resolve_tokenizer_path, with_token_counts
from presslake.llm.top_k import quantise_vector, top_k_inner_products
from presslake.llm.warc_archive import ContentArchive, build_page_index
from presslake.llm.warc_records import read_warc_files, write_warc_files
from presslake.operators.sizing import spread
from presslake.session import new_scratch_folder
from presslake.sources.tables import require_columns, get_table_path

TABLE_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality"],
    "benchmark": ["item_id", "text"],
    "conversations": ["conv_id", "turn", "role", "text"],
    "embeddings": ["vec_id", "embedding"],
    "pages": ["page_id", "url", "html"],
}
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
VECTOR_SCALE = 256
QUERY_SPACING = 50
NEIGHBOURS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a corpus table; raise if the table or a column is missing."""
    df = spark.read.parquet(get_table_path(spark, data_dir, name))
    require_columns(df, TABLE_COLUMNS[name], f"The input table {name}")
    return df.select(*TABLE_COLUMNS[name])


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labelled documents outside the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_network(read_corpus_table(spark, data_dir, "documents"), labels)


def repeating_weights(sources: list[str | None]) -> list[int]:
    """Assign `SOURCE_WEIGHTS` to the sources in round-robin order."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    scored = with_quality_score(documents, train_quality_network(spark, data_dir))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a weighted mix the same size as the corpus."""
    return mix_sources(
        spread(read_corpus_table(spark, data_dir, "documents")), repeating_weights
    ).usage()


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length limit."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    counts = with_token_counts(
        documents, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        _text_size_bytes(),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication statistics and a digest of its remaining bytes."""
    deduplicated = remove_duplicate_substrings(
        spread(read_corpus_table(spark, data_dir, "documents"))
    )
    return deduplicated.select(
        "doc_id",
        _text_size_bytes(),
        (_text_size_bytes() - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    documents = spread(read_corpus_table(spark, data_dir, "documents"))
    return with_benchmark_overlap(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "overlap.n_words",
        count_overlap_words(col("overlap")).alias("n_hit"),
        size("overlap.item_ids").cast("long").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (size("overlap.spans") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        spread(read_corpus_table(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by inner product after quantisation."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantise_vector("embedding", VECTOR_SCALE)
    )
    return top_k_inner_products(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = with_main_text(spread(read_corpus_table(spark, data_dir, "pages")))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store every page in a content-addressed archive, rebuild WARC files from it, and index those files.

    The archive and the files are written under `root`, by default a scratch folder that lasts until
    the application ends.
    """
    root = root or new_scratch_folder(spark, "web-archive")
    archive = ContentArchive(spark, f"{root}/archive")
    archive.store_pages(read_corpus_table(spark, data_dir, "pages"))
    write_warc_files(archive.records(), f"{root}/warc")
    return build_page_index(read_warc_files(spark, f"{root}/warc"))


def _text_size_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
