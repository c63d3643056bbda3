"""Build training sets from a table of document labels (``doc_id``, ``quality``, ``toxic``).

Not every document needs a label. Null labels, and labels with no id or no matching document,
provide no training examples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit

from lakesteward.llm.rows import bounded_sample
from lakesteward.llm.toxicity import MAX_EXAMPLES, ToxicityModel, fit_toxicity

FOLDS = 5
MAX_TRUSTED_DOCUMENTS = 200_000


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the fixed evaluation fold. Return false for null."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def fit_toxicity_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_examples`` positives, with all documents as unlabelled.

    Non-toxic labels are used only to estimate the class prior. Held-out labels are excluded.
    """
    train_labels = labels.filter(col("doc_id").isNotNull() & ~is_held_out())
    prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    toxic_docs = _sample_labelled_documents(
        docs, train_labels.filter(col("toxic") == 1), max_examples
    )
    return fit_toxicity(toxic_docs, docs, prior, max_examples)


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Return the documents labelled as good, deterministically sampled to ``max_documents``."""
    return _sample_labelled_documents(
        docs, labels.filter(col("quality") == 1), max_documents
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return the documents matching a sample of at most ``limit`` labelled ids.

    The ids are broadcast to avoid shuffling the corpus, and ``limit`` caps the broadcast size.
    """
    sampled_ids_df = bounded_sample(labels.select("doc_id").distinct(), limit)
    return docs.join(broadcast(sampled_ids_df), "doc_id", "left_semi")
