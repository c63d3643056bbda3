"""Jobs that run each corpus operator on a full table, replacing large outputs with digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from lakesteward.llm import (
    embedding_dedup,
    html_extraction,
    mixing,
    packing,
    phrase_dedup,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)
from lakesteward.llm.labels import (
    is_held_out,
    fit_toxicity_from_labels,
    sample_trusted_documents,
)
from lakesteward.llm.rows import utf8
from lakesteward.llm.token_ids import resolve_tokenizer_path
from lakesteward.sources.dataset import Dataset

SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY = "word_bpe_49k.json"

# Bytes that each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def repeated_phrases(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Count the words removed per document as duplicates of passages in earlier documents."""
    deduplicated_df = phrase_dedup.remove_repeated_phrases(
        _load_texts(spark, data_dir), min_words
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts adjacent."""
    text = utf8("text")
    record_size = length(text).cast("long") + RECORD_OVERHEAD_BYTES
    shard_key = _to_hex(xxhash64(text))
    return sharding.assign_shards(
        _load_texts(spark, data_dir), shards, shard_key, record_size
    ).select(
        "doc_id",
        record_size.alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Count the bytes removed per document as duplicates of long substrings seen earlier."""
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return suffix_dedup.find_repeated_bytes(
        _load_texts(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(suffix_dedup.bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out fold's labels."""
    docs = _load_texts(spark, data_dir)
    model = fit_toxicity_from_labels(docs, Dataset(spark, data_dir).table("labels"))
    scored_df = toxicity.score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, reporting each chunk's position in the training sequences."""
    tokenizer_path = resolve_tokenizer_path(VOCABULARY, tokenizer_dir)
    return packing.pack_documents(
        _load_texts(spark, data_dir), tokenizer_path, capacity
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = 1.5,
    max_passes: float = 2,
) -> DataFrame:
    """Count the words sampled from each document, assigning weights to sources round-robin."""
    docs = Dataset(spark, data_dir).table("documents")
    mixed_df = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, weights), budget, max_passes
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.group_near_duplicates(
        _load_texts(spark, data_dir), shingle_words, max_distance
    )
    return groups_df.withColumn("fingerprint", _to_hex(col("fingerprint")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and accept those that resemble the ones labelled as good."""
    docs = _load_texts(spark, data_dir)
    trusted_docs = sample_trusted_documents(
        docs, Dataset(spark, data_dir).table("labels")
    )
    return quality.score_quality(docs, quality.fit_quality(trusted_docs, docs)).drop(
        "text"
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Compute each vector's near-duplicate count and group within its label."""
    vectors_df = Dataset(spark, data_dir).table("embeddings")
    groups_df = embedding_dedup.group_similar_vectors(vectors_df, threshold)
    return groups_df.select("vec_id", "n_links", "component_id", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    pages = Dataset(spark, data_dir).table("pages")
    model = html_extraction.fit_extractor(html_extraction.bootstrap_labels(pages))
    return html_extraction.extract_main_text(pages, model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("documents").select("doc_id", "text")


def _to_hex(number: Column) -> Column:
    return lpad(lower(F.hex(number)), 16, "0")
