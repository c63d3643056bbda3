"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last returns documents with the same columns as its input. All stages return an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from lakesteward.llm import mixing, packing, simhash, suffix_dedup, toxicity
from lakesteward.llm.jobs import SOURCE_WEIGHTS, VOCABULARY
from lakesteward.llm.labels import fit_toxicity_from_labels
from lakesteward.llm.rows import wrap_rows, unwrap_rows
from lakesteward.llm.tasks import materialize_and_clean_shuffle
from lakesteward.llm.token_ids import resolve_tokenizer_path
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.scratch import delete_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    model = fit_toxicity_from_labels(
        *Dataset(spark, sf_dir).tables("documents", "labels")
    )
    return unwrap_rows(
        toxicity.score_toxicity(_select_with_row_struct(docs, "text"), model).filter(
            "predicted = 0"
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each SimHash group. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and update ``n_chars``.

    The first occurrence is kept. No row is dropped, even if its text becomes empty, and null text
    stays null.
    """
    spans_df = suffix_dedup.find_repeated_bytes(
        _select_with_row_struct(docs, "doc_id", "text"), min_bytes=100
    )
    text = when(col("text").isNotNull(), suffix_dedup.text_outside_spans())
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("row.n_chars"))
    return unwrap_rows(
        spans_df.withColumn("text", text), text=col("text"), n_chars=n_chars
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, preserving document ids."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    mixed_df = mixing.mix_sources(
        _select_with_row_struct(docs, "doc_id", "text", "source"), weights
    )
    return unwrap_rows(mixing.repeat_documents(mixed_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 4,096-token sequences and return one row per chunk."""
    chunks_df = packing.pack_documents(
        docs, resolve_tokenizer_path(VOCABULARY), capacity=4096
    )
    return chunks_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = Dataset(spark, sf_dir).table("documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
        if stage_index:
            delete_materialized(previous_docs)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so results can't overwrite the input."""
    return wrap_rows(docs, **{name: col(name) for name in columns})
